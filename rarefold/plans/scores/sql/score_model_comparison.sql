-- ROC-AUC from the events' mean ranks, and average precision as the mean precision at each event.
WITH ranked AS (
    SELECT model_name, is_event,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           avg(is_event) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM scored_cases
    WINDOW rising AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name,
       count(*) AS cases,
       count(*) FILTER (is_event = 1) AS events,
       events / cases AS base_rate,
       (sum(mean_rank * is_event) - events * (events + 1) / 2)
           / nullif(events * (cases - events), 0) AS roc_auc,
       avg(precision_here) FILTER (is_event = 1) AS average_precision
FROM ranked
GROUP BY model_name
