-- Money saved against review work, deciding every case at every threshold.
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
)
SELECT * FROM sweep
