WITH TX_CTE,
bad AS (
    SELECT DISTINCT msno FROM tx
    WHERE coalesce(is_cancel AND NOT auto_renew, FALSE)
       OR coalesce(NOT is_cancel AND plan_days = 0 AND actual_paid = 0, FALSE)
),
lk_counts AS (
    SELECT list_price, plan_days, count(*) AS rows FROM tx
    WHERE trans_date < DATE '2016-01-01' AND list_price IS NOT NULL AND list_price <> 0
    GROUP BY list_price, plan_days
),
lk AS (
    SELECT list_price AS lk_price, plan_days AS lk_days FROM (
        SELECT *, row_number() OVER (PARTITION BY list_price ORDER BY rows DESC, plan_days ASC) AS rn FROM lk_counts
    ) WHERE rn = 1
),
imp AS (
    SELECT k.msno, k.pay_method,
           CASE WHEN k.plan_days = 0 AND lk.lk_days IS NOT NULL THEN lk.lk_days ELSE k.plan_days END AS plan_days,
           k.list_price, k.actual_paid, k.auto_renew, k.trans_date, k.exp_date, k.is_cancel, k.release
    FROM tx k LEFT JOIN lk ON k.plan_days = 0 AND k.actual_paid = lk.lk_price
    WHERE k.msno NOT IN (SELECT msno FROM bad)
),
md AS (
    SELECT *,
           CASE WHEN plan_days = 360 THEN 11 ELSE 12 * (plan_days // 365) + (plan_days % 365) // 30 END AS mm,
           CASE WHEN plan_days = 360 THEN 25 ELSE (plan_days % 365) % 30 END AS dd
    FROM imp
),
xs AS (SELECT *, exp_date - dd + 1 AS xd FROM md),
ys AS (SELECT *, CAST(xd - to_months(mm) AS DATE) AS yd FROM xs),
started AS (SELECT *, CASE WHEN plan_days = 0 THEN NULL WHEN day(yd) < day(xd) THEN yd + 1 ELSE yd END AS st FROM ys)
SELECT msno, pay_method, plan_days, list_price, actual_paid, auto_renew, trans_date, exp_date, is_cancel, release,
       CASE WHEN is_cancel THEN NULL WHEN trans_date <= st THEN st ELSE trans_date END AS corr_start_date,
       CASE WHEN is_cancel THEN greatest(exp_date, trans_date) ELSE exp_date END AS corr_exp_date
FROM started
WHERE is_cancel OR (st IS NOT NULL AND (trans_date <= st OR (st < trans_date AND trans_date <= exp_date)))
