-- Every case with its rank and the share of events down to it.
WITH curve AS (
    SELECT model_name, case_id,
           row_number() OVER riskier AS score_rank,
           count(*) OVER model AS n,
           sum(is_event) OVER riskier / nullif(sum(is_event) OVER model, 0) AS gain_pct
    FROM scored_cases
    WINDOW model AS (PARTITION BY model_name),
           riskier AS (PARTITION BY model_name ORDER BY score DESC, case_id)
)
SELECT model_name, case_id, score_rank, score_rank / n AS population_pct, gain_pct FROM curve
