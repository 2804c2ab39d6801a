-- Rings found by passing the smallest account name along fraudulent payments.
WITH RECURSIVE frauds AS (
    SELECT DISTINCT txn_id, name_orig, name_dest, amount
    FROM wallet_txns
    WHERE is_fraud = 1 AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), links AS (
    SELECT name_orig AS account, name_dest AS other FROM frauds
    UNION
    SELECT name_dest, name_orig FROM frauds
), members(account, ring) USING KEY (account) AS (
    SELECT DISTINCT account, account FROM links
    UNION ALL
    SELECT links.other, min(members.ring)
    FROM members
    JOIN links USING (account)
    JOIN recurring.members known ON known.account = links.other AND members.ring < known.ring
    GROUP BY links.other
), takings AS (
    SELECT ring, count(*) AS ring_frauds,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS ring_amount
    FROM frauds JOIN members ON account = name_orig
    GROUP BY ring
)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_accounts, ring_frauds, ring_amount
FROM members JOIN takings USING (ring)
