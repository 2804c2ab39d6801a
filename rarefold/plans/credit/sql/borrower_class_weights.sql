-- Both class weights of every borrower.
SELECT borrower_id, defaulted,
       count(*) OVER () / (count(DISTINCT defaulted) OVER () * count(*) OVER own_class)
           AS balanced_weight,
       count(*) FILTER (defaulted = 0) OVER () / count(*) OVER own_class AS ratio_weight
FROM borrowers
WINDOW own_class AS (PARTITION BY defaulted)
