WITH TX_CTE,
p AS (
    SELECT plan_days,
           datediff('day', trans_date,
               CAST(date_trunc('month', exp_date) - to_months(
                   CASE WHEN plan_days = 360 THEN 11 ELSE 12 * (plan_days // 365) + (plan_days % 365) // 30 END) AS DATE)
               + CAST(day(exp_date) - CASE WHEN plan_days = 360 THEN 25 ELSE (plan_days % 365) % 30 END AS INTEGER)) AS lag
    FROM tx WHERE NOT is_cancel AND plan_days > 0
)
SELECT plan_days, count(*) AS rows, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag < -7) AS early_rows, count(*) FILTER (WHERE lag > 0) AS late_rows
FROM p GROUP BY plan_days
