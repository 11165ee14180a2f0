WITH TX_CTE
SELECT CAST(floor(plan_days / 30) AS INTEGER) AS days_bin, CAST(floor(actual_paid / 50) AS INTEGER) AS paid_bin, count(*) AS rows
FROM tx WHERE NOT is_cancel AND actual_paid IS NOT NULL GROUP BY 1, 2
