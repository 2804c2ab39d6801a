-- Counts over all relay pairs, formed one by one.
SELECT count(*) AS total_resends,
       count(DISTINCT resent.name_orig) AS unique_mule_accounts,
       CAST(sum(resent.is_fraud) AS BIGINT) AS resends_that_are_fraud
FROM wallet_txns received, wallet_txns resent
WHERE received.is_fraud = 1
  AND resent.name_orig = received.name_dest
  AND resent.step >= received.step
