WITH TX_CTE
SELECT *, list_price - actual_paid AS discount,
       CASE WHEN plan_days <> 0 THEN CAST(round(CAST(CAST(actual_paid AS DOUBLE) / plan_days AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS paid_per_day
FROM tx
