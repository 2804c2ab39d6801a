-- Frauds with a merchant or an unknown party.
SELECT count(*) AS frauds,
       count(*) FILTER (left(name_orig, 1) = 'M') AS from_merchants,
       count(*) FILTER (left(name_dest, 1) = 'M') AS to_merchants,
       count(*) FILTER (name_orig IS NULL OR name_dest IS NULL) AS with_unknown_party
FROM wallet_txns
WHERE is_fraud = 1
