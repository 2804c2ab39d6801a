-- Confusion counts and quality at each threshold.
WITH counts AS (
    SELECT model_name, threshold,
           count(*) FILTER (score > threshold AND is_event = 1) AS tp,
           count(*) FILTER (score > threshold AND is_event = 0) AS fp,
           count(*) FILTER (score <= threshold AND is_event = 1) AS fn,
           count(*) FILTER (score <= threshold AND is_event = 0) AS tn
    FROM scored_cases, (SELECT range / 100 AS threshold FROM range(5, 100))
    GROUP BY model_name, threshold
)
SELECT *,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (tp + fp) / (tp + fp + fn + tn) AS flagged_share
FROM counts
