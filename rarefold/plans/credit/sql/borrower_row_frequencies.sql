-- How often each complete record occurs.
SELECT * EXCLUDE (borrower_id), count(*) AS copies
FROM borrowers
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
