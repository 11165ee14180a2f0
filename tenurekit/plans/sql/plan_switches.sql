WITH TX_CTE, LABEL_PERIODS_CTE,
held AS (SELECT DISTINCT msno, start_date, end_date, plan_days, list_price FROM periods WHERE NOT is_indeterminate),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY start_date, end_date, plan_days NULLS FIRST, list_price NULLS FIRST) AS n FROM held
)
SELECT x.plan_days AS from_plan_days, x.list_price AS from_list_price, y.plan_days AS to_plan_days, y.list_price AS to_list_price,
       count(*) AS moves, count(DISTINCT x.msno) AS members
FROM numbered x JOIN numbered y ON x.msno = y.msno AND y.n = x.n + 1 GROUP BY ALL
