WITH TX_CTE,
ranked AS (
    SELECT *, rank() OVER (PARTITION BY msno ORDER BY trans_date DESC, exp_date DESC, is_cancel DESC) AS rk FROM tx
)
SELECT msno, max(trans_date) AS latest_trans_date, max(exp_date) AS latest_exp_date,
       bool_or(is_cancel) AS latest_is_cancel, coalesce(bool_or(auto_renew), max(auto_renew)) AS latest_auto_renew
FROM ranked WHERE rk = 1 GROUP BY msno
