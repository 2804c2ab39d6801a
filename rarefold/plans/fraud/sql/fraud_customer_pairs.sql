-- Distinct parties of frauds without a merchant.
SELECT DISTINCT is_fraud, name_orig, name_dest
FROM wallet_txns
WHERE is_fraud = 1 AND left(name_orig, 1) <> 'M' AND left(name_dest, 1) <> 'M'
