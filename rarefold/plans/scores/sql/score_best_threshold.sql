-- The threshold with the best F1 on each grid.
WITH grids AS (
    SELECT 'coarse' AS grid, range / 100 AS threshold FROM range(5, 96, 5)
    UNION ALL
    SELECT 'fine', range / 100 FROM range(5, 99)
), counts AS (
    SELECT model_name, grid, threshold,
           count(*) FILTER (score > threshold AND is_event = 1) AS tp,
           count(*) FILTER (score > threshold AND is_event = 0) AS fp,
           count(*) FILTER (score <= threshold AND is_event = 1) AS fn,
           count(*) FILTER (score <= threshold AND is_event = 0) AS tn
    FROM scored_cases, grids
    GROUP BY model_name, grid, threshold
)
SELECT model_name, grid, threshold,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM counts
QUALIFY row_number() OVER (PARTITION BY model_name, grid ORDER BY f1 DESC, threshold) = 1
