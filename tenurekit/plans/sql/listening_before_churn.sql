WITH TX_CTE, LABEL_PERIODS_CTE,
pop AS (
    SELECT msno FROM periods GROUP BY msno
    HAVING coalesce(bool_or(NOT is_indeterminate AND start_date <= DATE '2017-02-28' AND end_date >= DATE '2017-02-01'), FALSE)
       AND NOT coalesce(bool_or(is_indeterminate AND start_date <= DATE '2017-03-31' AND end_date >= DATE '2017-02-01'), FALSE)
),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2017-02-01', DATE '2017-04-01', INTERVAL 1 DAY) t(d)),
open_days AS (
    SELECT m.msno, x.d FROM pop m CROSS JOIN days x
    WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE p.msno = m.msno AND NOT p.is_indeterminate AND x.d BETWEEN p.start_date AND p.end_date)
),
runs AS (SELECT msno, d, d - CAST(row_number() OVER (PARTITION BY msno ORDER BY d) AS INTEGER) AS grp FROM open_days),
gaps AS (SELECT msno, min(d) AS s, max(d) AS e, count(*) AS n FROM runs GROUP BY msno, grp),
labelled AS (
    SELECT p.msno, coalesce(bool_or(g.n >= 30 AND g.s <= DATE '2017-02-28' AND g.e >= DATE '2017-03-01'), FALSE) AS is_churn
    FROM pop p LEFT JOIN gaps g USING (msno) GROUP BY p.msno
),
expiring AS (
    SELECT l.msno, l.is_churn, max(p.end_date) AS expiry FROM labelled l JOIN periods p USING (msno)
    WHERE NOT p.is_indeterminate AND p.end_date BETWEEN DATE '2017-02-01' AND DATE '2017-02-28' GROUP BY l.msno, l.is_churn
),
listened AS (
    SELECT msno, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d,
           num_25 + num_50 + num_75 + num_985 + num_100 AS plays, greatest(total_secs, 0.0) AS secs
    FROM (SELECT DISTINCT * FROM user_logs)
),
usage AS (
    SELECT e.msno, e.is_churn, h.weeks, count(DISTINCT u.d) AS active, sum(u.plays) AS plays, sum(u.secs) AS secs
    FROM expiring e CROSS JOIN (VALUES (1), (2), (4), (6), (9), (12)) h(weeks)
    LEFT JOIN listened u ON u.msno = e.msno AND u.d <= e.expiry AND u.d > e.expiry - 7 * h.weeks
    GROUP BY e.msno, e.is_churn, h.weeks
)
SELECT is_churn, weeks, count(*) AS members, count(*) FILTER (WHERE active > 0) AS listeners, avg(active) AS active_days,
       avg(plays / active) FILTER (WHERE active > 0) AS plays_per_day, avg(secs / active) FILTER (WHERE active > 0) AS secs_per_day
FROM usage GROUP BY is_churn, weeks
