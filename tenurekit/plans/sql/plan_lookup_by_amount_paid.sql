WITH TX_CTE,
c AS (
    SELECT actual_paid, plan_days, count(*) AS rows FROM tx
    WHERE NOT is_cancel AND plan_days > 0 AND actual_paid > 0 AND trans_date < DATE '2016-01-01'
    GROUP BY actual_paid, plan_days
),
r AS (SELECT *, row_number() OVER (PARTITION BY actual_paid ORDER BY rows DESC, plan_days ASC) AS rn FROM c)
SELECT actual_paid, plan_days, rows FROM r WHERE rn = 1
