-- Every figure of the four report tables.
WITH grid AS (
    SELECT 'fraud_forest' AS model_name, range / 100 AS threshold FROM range(2, 51, 2)
    UNION ALL
    SELECT 'fraud_boosted', range / 100 FROM range(50, 99, 2)
), decided AS (
    SELECT model_name, threshold, is_event, score > threshold AS hit,
           coalesce(amount, 0) * is_event AS stolen
    FROM scored_cases JOIN grid USING (model_name)
), sweep AS (
    SELECT model_name, threshold,
           CAST(coalesce(sum(stolen) FILTER (NOT hit), 0) AS DECIMAL(28, 2)) AS money_lost,
           coalesce(sum(stolen) FILTER (hit) / nullif(sum(stolen), 0), 0) AS saved_pct,
           count(*) FILTER (hit) AS flagged,
           flagged / count(*) AS flagged_pct,
           coalesce(sum(is_event) FILTER (hit) / nullif(sum(is_event), 0), 0) AS recall
    FROM decided
    GROUP BY model_name, threshold
), curve AS (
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
), wide AS (
    SELECT 'type_stats' AS report, txn_type AS series, 0 AS point,
           ['total', 'fraud', 'fraud_pct'] AS measures,
           [count(is_fraud), count(*) FILTER (is_fraud = 1), avg(is_fraud)] AS figures
    FROM wallet_txns WHERE txn_type IS NOT NULL GROUP BY txn_type
    UNION ALL
    SELECT 'hourly_stats', 'all', (step % 24 + 24) % 24 AS hour_of_day,
           ['total_tx', 'fraud_tx', 'fraud_pct'],
           [count(is_fraud), count(*) FILTER (is_fraud = 1), avg(is_fraud)]
    FROM wallet_txns GROUP BY hour_of_day
    UNION ALL
    SELECT 'threshold_sweep', model_name, CAST(threshold * 100 AS INTEGER),
           ['thr', 'money_lost', 'saved_pct', 'flagged', 'flagged_pct', 'recall'],
           [threshold, money_lost, saved_pct, flagged, flagged_pct, recall]
    FROM sweep
    UNION ALL
    SELECT 'gains_curve', model_name, point_no,
           ['population_pct', 'gain_pct'], [population_pct, gain_pct]
    FROM points WHERE model_name IN ('fraud_forest', 'fraud_boosted', 'Random (no model)')
)
SELECT report, series, point, unnest(measures) AS measure, unnest(figures) AS figure FROM wide
