-- The riskiest tenth of the credit cases.
SELECT case_id, row_number() OVER (ORDER BY score DESC, case_id) AS queue_position, score
FROM scored_cases
WHERE model_name = 'credit_boosted'
QUALIFY queue_position <= (count(*) OVER () + 9) // 10
