WITH TX_CTE,
p AS (
    SELECT msno, trans_date, exp_date, plan_days,
           CASE WHEN plan_days = 360 THEN 11 ELSE 12 * (plan_days // 365) + (plan_days % 365) // 30 END AS mm,
           CASE WHEN plan_days = 360 THEN 25 ELSE (plan_days % 365) % 30 END AS dd
    FROM tx WHERE NOT is_cancel
),
x AS (SELECT *, exp_date - dd + 1 AS xd FROM p),
y AS (SELECT *, CAST(xd - to_months(mm) AS DATE) AS yd FROM x)
SELECT msno, trans_date, exp_date, plan_days,
       exp_date - (plan_days - 1) AS start_flat,
       CASE WHEN plan_days = 0 THEN NULL
            WHEN day(yd) < day(xd) THEN yd + 1 ELSE yd END AS start_calendar,
       CAST(date_trunc('month', exp_date) - to_months(mm) AS DATE) + CAST(day(exp_date) - dd AS INTEGER) AS start_months_first
FROM y
