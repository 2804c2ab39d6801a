-- The mean of every variable per class.
SELECT defaulted, avg(COLUMNS(* EXCLUDE (borrower_id, defaulted)))
FROM borrowers
GROUP BY defaulted
