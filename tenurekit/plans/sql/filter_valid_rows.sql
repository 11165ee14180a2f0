WITH TX_CTE
SELECT * FROM tx
WHERE trans_date >= DATE '2015-11-01'
  AND NOT coalesce(NOT is_cancel AND plan_days = 0, FALSE)
  AND NOT coalesce(is_cancel AND NOT auto_renew, FALSE)
