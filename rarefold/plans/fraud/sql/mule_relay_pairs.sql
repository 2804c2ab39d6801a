-- Each fraud with its recipient's later payments.
SELECT received.name_dest AS mule_account,
       received.txn_id AS received_txn_id,
       received.amount AS amount_received,
       resent.txn_id AS resent_txn_id,
       resent.amount AS amount_resent,
       resent.txn_type AS resend_type,
       resent.is_fraud AS resend_is_fraud
FROM wallet_txns received, wallet_txns resent
WHERE received.is_fraud = 1
  AND resent.name_orig = received.name_dest
  AND resent.step >= received.step
