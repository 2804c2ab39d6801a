-- Suspicious debt ratios against missing income.
SELECT suspect, no_income, count(borrower_id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY suspect), 0) AS row_share
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) cells(suspect, no_income)
LEFT JOIN borrowers
    ON suspect = (coalesce(debt_ratio, 0) > 1) AND no_income = (coalesce(income, 0) = 0)
GROUP BY suspect, no_income
