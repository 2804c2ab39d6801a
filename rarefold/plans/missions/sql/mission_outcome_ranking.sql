-- A period's landing outcomes by frequency.
SELECT landing_outcome, count(*) AS missions,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS outcome_rank
FROM mission_log
WHERE launch_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
  AND launch_date BETWEEN '2010-06-04' AND '2017-03-20'
  AND landing_outcome IS NOT NULL
GROUP BY landing_outcome
