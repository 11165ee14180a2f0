WITH TX_CTE, LABEL_PERIODS_CTE,
months AS (
    SELECT DISTINCT CAST(date_trunc('month', end_date) AS DATE) AS a, last_day(end_date) AS b FROM periods WHERE NOT is_indeterminate
),
known AS (SELECT * FROM months WHERE b + 31 <= (SELECT last_day(max(trans_date)) FROM tx)),
pop AS (
    SELECT k.a, k.b, p.msno,
           max(p.end_date) FILTER (WHERE NOT p.is_indeterminate AND p.start_date <= p.end_date AND p.start_date <= k.b) AS upto,
           min(p.start_date) FILTER (WHERE NOT p.is_indeterminate AND p.start_date <= p.end_date AND p.start_date > k.b) AS again
    FROM known k JOIN periods p ON p.start_date <= k.b + 31 AND p.end_date >= k.a GROUP BY k.a, k.b, p.msno
    HAVING bool_or(NOT p.is_indeterminate AND p.start_date <= k.b) AND NOT bool_or(p.is_indeterminate)
),
-- Covered up to the day before the gap that reaches over the month's end; none if the last day is covered and the next one too.
labelled AS (
    SELECT a, msno, upto < b + 1 AND coalesce(again, b + 32) > b + 1
                    AND least(coalesce(again, b + 32), b + 32) - greatest(coalesce(upto, a - 1) + 1, a) >= 30
                    AND greatest(coalesce(upto, a - 1) + 1, a) <= b AS is_churn
    FROM pop
),
events AS (SELECT DISTINCT * EXCLUDE (release) FROM tx),
recent AS (
    SELECT a, l.msno, count(*) FILTER (WHERE NOT is_cancel) AS purchases, count(*) FILTER (WHERE is_cancel) AS cancellations,
           sum(actual_paid) FILTER (WHERE NOT is_cancel) AS paid
    FROM labelled l JOIN events e ON e.msno = l.msno AND e.trans_date >= a - 90 AND e.trans_date < a GROUP BY a, l.msno
),
latest AS (
    SELECT a, l.msno, trans_date, plan_days, actual_paid, auto_renew FROM labelled l JOIN events e ON e.msno = l.msno AND NOT is_cancel AND trans_date < a
    QUALIFY row_number() OVER (PARTITION BY a, l.msno ORDER BY trans_date DESC, exp_date DESC, plan_days DESC, actual_paid DESC, auto_renew DESC) = 1
),
logs AS (SELECT DISTINCT *, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM user_logs),
heard AS (
    SELECT a, l.msno, count(DISTINCT d) AS active_days, sum(num_25 + num_50 + num_75 + num_985 + num_100) AS plays, sum(greatest(total_secs, 0)) AS secs
    FROM labelled l JOIN logs g ON g.msno = l.msno AND g.d >= a - 28 AND g.d < a GROUP BY a, l.msno
)
SELECT l.msno, l.a AS month, is_churn, coalesce(purchases, 0) AS purchases, coalesce(cancellations, 0) AS cancellations, coalesce(paid, 0) AS paid,
       plan_days AS last_plan_days, actual_paid AS last_actual_paid, auto_renew AS last_auto_renew, l.a - trans_date AS days_since_purchase,
       coalesce(active_days, 0) AS active_days, coalesce(plays, 0) AS plays, coalesce(secs, 0) AS secs
FROM labelled l LEFT JOIN recent r USING (a, msno) LEFT JOIN latest t USING (a, msno) LEFT JOIN heard h USING (a, msno)
