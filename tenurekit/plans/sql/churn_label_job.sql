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
gaps AS (SELECT msno, min(d) AS s, max(d) AS e, count(*) AS n FROM runs GROUP BY msno, grp)
SELECT p.msno, coalesce(bool_or(g.n >= 30 AND g.s <= DATE '2017-02-28' AND g.e >= DATE '2017-03-01'), FALSE) AS is_churn
FROM pop p LEFT JOIN gaps g USING (msno) GROUP BY p.msno
