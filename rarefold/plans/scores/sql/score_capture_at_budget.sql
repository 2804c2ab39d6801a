-- Events and money caught within each review budget.
WITH marked AS (
    SELECT model_name, budget, is_event, coalesce(amount, 0) * is_event AS stolen,
           row_number() OVER (PARTITION BY model_name, budget ORDER BY score DESC, case_id)
               <= ceil(budget * count(*) OVER (PARTITION BY model_name, budget)) AS seen
    FROM scored_cases, unnest([0.005, 0.01, 0.02, 0.09, 0.10]) budgets(budget)
)
SELECT model_name, CAST(budget AS DOUBLE) AS budget,
       count(*) FILTER (seen) AS reviewed,
       count(*) FILTER (seen AND is_event = 1) AS caught,
       caught / nullif(sum(is_event), 0) AS capture,
       capture / (reviewed / count(*)) AS lift,
       sum(stolen) FILTER (seen) / nullif(sum(stolen), 0) AS money_capture
FROM marked
GROUP BY model_name, marked.budget
