WITH TX_CTE,
p AS (
    SELECT msno, trans_date, exp_date, plan_days,
           CAST(date_trunc('month', exp_date) - to_months(
               CASE WHEN plan_days = 360 THEN 11 ELSE 12 * (plan_days // 365) + (plan_days % 365) // 30 END) AS DATE)
           + CAST(day(exp_date) - CASE WHEN plan_days = 360 THEN 25 ELSE (plan_days % 365) % 30 END AS INTEGER) AS start_date
    FROM tx WHERE NOT is_cancel AND plan_days > 0
)
SELECT msno, trans_date, exp_date, plan_days, start_date,
       datediff('day', start_date, trans_date) > 7 AS backdated,
       CASE WHEN datediff('day', start_date, trans_date) > 7 THEN trans_date - 8 ELSE start_date END AS clamped_start
FROM p
