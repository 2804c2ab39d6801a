-- Every flight with its landing label.
SELECT *,
       if(outcome IN ('None None', 'None ASDS', 'False ASDS', 'False RTLS', 'False Ocean'), 0, 1)
           AS landed
FROM flight_records
