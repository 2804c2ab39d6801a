-- Money saved within each budget, ranking by score or by expected loss.
WITH marked AS (
    SELECT model_name, ranking, budget, is_event, amount * is_event AS stolen,
           row_number() OVER (
               PARTITION BY model_name, ranking, budget
               ORDER BY score * if(ranking = 'score', 1, CAST(amount AS DOUBLE)) DESC, case_id)
               <= ceil(budget * count(*) OVER (PARTITION BY model_name, ranking, budget)) AS seen
    FROM scored_cases, unnest(['score', 'expected_loss']) rankings(ranking),
         unnest([0.005, 0.02, 0.10]) budgets(budget)
    WHERE amount IS NOT NULL
)
SELECT model_name, ranking, CAST(budget AS DOUBLE) AS budget,
       count(*) FILTER (seen) AS reviewed,
       count(*) FILTER (seen AND is_event = 1) AS caught,
       CAST(sum(stolen) FILTER (seen) AS DECIMAL(28, 2)) AS money_saved,
       coalesce(money_saved / nullif(sum(stolen), 0), 0) AS saved_pct
FROM marked
GROUP BY model_name, ranking, marked.budget
