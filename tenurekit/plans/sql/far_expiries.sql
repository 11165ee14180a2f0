WITH TX_CTE
SELECT * FROM tx
WHERE NOT is_cancel AND plan_days IN (30, 31)
  AND ((year(exp_date) = year(trans_date) AND month(exp_date) - month(trans_date) >= 2)
    OR (year(exp_date) <> year(trans_date)
        AND 12 * (year(exp_date) - year(trans_date)) + month(exp_date) - month(trans_date) > 4))
