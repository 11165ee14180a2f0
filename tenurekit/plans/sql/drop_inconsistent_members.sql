WITH TX_CTE,
bad AS (
    SELECT DISTINCT msno FROM tx
    WHERE coalesce(is_cancel AND NOT auto_renew, FALSE)
       OR coalesce(NOT is_cancel AND plan_days = 0 AND actual_paid = 0, FALSE)
)
SELECT * FROM tx WHERE msno NOT IN (SELECT msno FROM bad)
