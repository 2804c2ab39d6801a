-- Payments sent by accounts that had received a fraud by then.
WITH mules AS (
    SELECT name_dest AS mule_account, min(step) AS first_fraud_step
    FROM wallet_txns WHERE is_fraud = 1 GROUP BY name_dest
)
SELECT DISTINCT txn_id, mule_account, step, amount, first_fraud_step
FROM wallet_txns JOIN mules ON name_orig = mule_account AND step >= first_fraud_step
