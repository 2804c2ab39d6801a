-- The best threshold of each fraud model under each goal.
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
), merits AS (
    SELECT sweep.*, goal,
           CASE WHEN goal = 'half_percent' AND flagged_pct <= 0.005 THEN saved_pct
                WHEN goal = 'two_percent' AND flagged_pct <= 0.02 THEN saved_pct
                WHEN goal = 'save_eighty' AND saved_pct >= 0.8 THEN -flagged_pct END AS merit
    FROM sweep, unnest(['half_percent', 'two_percent', 'save_eighty']) goals(goal)
)
SELECT model_name, goal,
       if(merit IS NULL, NULL, threshold) AS threshold,
       if(merit IS NULL, NULL, flagged_pct) AS flagged_pct,
       if(merit IS NULL, NULL, saved_pct) AS saved_pct
FROM merits
QUALIFY row_number() OVER (
    PARTITION BY model_name, goal ORDER BY merit DESC NULLS LAST, merits.threshold DESC) = 1
