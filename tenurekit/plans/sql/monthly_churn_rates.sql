WITH TX_CTE, LABEL_PERIODS_CTE,
months AS (
    SELECT DISTINCT CAST(date_trunc('month', end_date) AS DATE) AS a, last_day(end_date) AS b FROM periods WHERE NOT is_indeterminate
),
known AS (SELECT * FROM months WHERE b + 31 <= (SELECT last_day(max(trans_date)) FROM tx)),
pop AS (
    SELECT k.a, k.b, p.msno FROM known k JOIN periods p ON p.start_date <= k.b + 31 AND p.end_date >= k.a GROUP BY k.a, k.b, p.msno
    HAVING bool_or(NOT p.is_indeterminate AND p.start_date <= k.b) AND NOT bool_or(p.is_indeterminate)
),
open_days AS (
    SELECT m.a, m.b, m.msno, m.a + CAST(i AS INTEGER) AS d FROM pop m CROSS JOIN range(0, 62) t(i)
    WHERE m.a + CAST(i AS INTEGER) <= m.b + 31 AND NOT EXISTS (
        SELECT 1 FROM periods p WHERE p.msno = m.msno AND NOT p.is_indeterminate AND m.a + CAST(i AS INTEGER) BETWEEN p.start_date AND p.end_date
    )
),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY a, msno ORDER BY d) AS INTEGER) AS grp FROM open_days),
churned AS (
    SELECT DISTINCT a, msno FROM (SELECT a, b, msno FROM runs GROUP BY a, b, msno, grp HAVING count(*) >= 30 AND min(d) <= b AND max(d) > b)
)
SELECT k.a AS month, count(p.msno) AS members, count(c.msno) AS churned, count(c.msno) / nullif(count(p.msno), 0) AS churn_rate
FROM known k LEFT JOIN pop p ON p.a = k.a LEFT JOIN churned c ON c.a = p.a AND c.msno = p.msno GROUP BY k.a
