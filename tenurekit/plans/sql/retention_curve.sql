WITH TX_CTE, LABEL_PERIODS_CTE,
firsts AS (
    SELECT msno, CAST(date_trunc('month', min(trans_date)) AS DATE) AS cohort_month, min(cs) AS day0 FROM rows_ok WHERE NOT is_cancel GROUP BY msno
),
points AS (
    SELECT f.*, CAST(30 * i AS INTEGER) AS days_later FROM firsts f CROSS JOIN range(0, 400) t(i)
    WHERE f.day0 + CAST(30 * i AS INTEGER) <= (SELECT max(trans_date) FROM tx)
),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM periods p WHERE p.msno = q.msno AND NOT p.is_indeterminate AND q.day0 + q.days_later BETWEEN p.start_date AND p.end_date
    ) AS is_covered
    FROM points q
)
SELECT cohort_month, days_later, count(*) AS members, count(*) FILTER (WHERE is_covered) AS covered, count(*) FILTER (WHERE is_covered) / count(*) AS share
FROM marked GROUP BY cohort_month, days_later
