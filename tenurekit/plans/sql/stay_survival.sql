WITH TX_CTE, LABEL_PERIODS_CTE,
cover AS (SELECT DISTINCT msno, start_date, end_date, plan_days FROM periods WHERE NOT is_indeterminate AND start_date <= end_date),
marked AS (
    SELECT *, coalesce(max(end_date) OVER (PARTITION BY msno ORDER BY start_date, end_date, plan_days
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 5 < start_date, TRUE) AS brk
    FROM cover
),
grouped AS (SELECT *, count(*) FILTER (WHERE brk) OVER (PARTITION BY msno ORDER BY start_date, end_date, plan_days ROWS UNBOUNDED PRECEDING) AS g FROM marked),
latest AS (SELECT max(trans_date) AS t FROM tx),
stays AS (
    SELECT arg_min(plan_days, (start_date, end_date, plan_days)) AS plan_days, least(max(end_date), t) - min(start_date) + 1 AS days, max(end_date) + 5 <= t AS over
    FROM grouped, latest GROUP BY msno, g, t HAVING min(start_date) <= t
),
points AS (
    SELECT s.plan_days, s.days, count(*) FILTER (WHERE over) AS ended,
           (SELECT count(*) FROM stays r WHERE r.plan_days = s.plan_days AND r.days >= s.days) AS at_risk
    FROM stays s GROUP BY s.plan_days, s.days HAVING count(*) FILTER (WHERE over) > 0
)
SELECT plan_days, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY plan_days ORDER BY days) AS staying FROM points
