WITH TX_CTE
SELECT msno, pay_method, plan_days, list_price, actual_paid, auto_renew, trans_date, exp_date, is_cancel,
       CASE WHEN bool_or(release = 1) THEN 1 ELSE 2 END AS first_release,
       bool_or(release = 1) AND bool_or(release = 2) AS in_both
FROM tx GROUP BY ALL
