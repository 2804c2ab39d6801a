-- The gains curves at 200 ranks, and the diagonal.
WITH curve AS (
    SELECT model_name, case_id,
           row_number() OVER riskier AS score_rank,
           count(*) OVER model AS n,
           sum(is_event) OVER riskier / nullif(sum(is_event) OVER model, 0) AS gain_pct
    FROM scored_cases
    WINDOW model AS (PARTITION BY model_name),
           riskier AS (PARTITION BY model_name ORDER BY score DESC, case_id)
), points AS (
    SELECT model_name, CAST(range AS INTEGER) AS point_no,
           score_rank / n AS population_pct, gain_pct
    FROM curve
    JOIN (SELECT DISTINCT model_name, range, 1 + range * (n - 1) // 199 AS score_rank
          FROM (SELECT DISTINCT model_name, n FROM curve), range(200))
        USING (model_name, score_rank)
    UNION ALL
    SELECT 'Random (no model)', CAST(range AS INTEGER), range / 49, range / 49 FROM range(50)
)
SELECT * FROM points
