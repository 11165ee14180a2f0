WITH TX_CTE, LABEL_PERIODS_CTE,
mem AS (SELECT DISTINCT msno FROM periods),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2017-02-01', DATE '2017-04-01', INTERVAL 1 DAY) t(d)),
covered AS (
    SELECT DISTINCT p.msno, x.d FROM periods p JOIN days x ON x.d BETWEEN p.start_date AND p.end_date
    WHERE NOT p.is_indeterminate
),
open_days AS (
    SELECT m.msno, x.d FROM mem m CROSS JOIN days x
    WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.msno = m.msno AND c.d = x.d)
),
runs AS (SELECT msno, d, d - CAST(row_number() OVER (PARTITION BY msno ORDER BY d) AS INTEGER) AS grp FROM open_days)
SELECT msno, min(d) AS gap_start, max(d) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days FROM runs GROUP BY msno, grp
