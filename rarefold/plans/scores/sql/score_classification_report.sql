-- Per-class and averaged quality at the operating thresholds.
WITH decided AS (
    SELECT model_name, is_event, CAST(score > threshold AS INTEGER) AS predicted
    FROM scored_cases
    JOIN (VALUES ('fraud_forest', 0.30), ('fraud_boosted', 0.94), ('credit_forest', 0.20),
                 ('credit_boosted', 0.76)) operating(model_name, threshold) USING (model_name)
), classes AS (
    SELECT model_name, CAST(class AS VARCHAR) AS entry,
           coalesce(avg(CAST(is_event = class AS INTEGER)) FILTER (predicted = class), 0) AS p,
           coalesce(avg(CAST(predicted = class AS INTEGER)) FILTER (is_event = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (is_event = class) AS n,
           avg(CAST(predicted = is_event AS INTEGER)) AS accuracy
    FROM decided, range(2) both_classes(class)
    GROUP BY model_name, class
)
SELECT model_name, entry, p AS "precision", r AS recall, f AS f1, n AS support, accuracy
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), CAST(sum(n) AS BIGINT), min(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       CAST(sum(n) AS BIGINT), min(accuracy)
FROM classes GROUP BY model_name
