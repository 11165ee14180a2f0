WITH TX_CTE, LABEL_PERIODS_CTE,
cover AS (SELECT msno, start_date, end_date FROM periods WHERE NOT is_indeterminate AND start_date <= end_date),
events AS (
    SELECT msno, start_date AS d, 1 AS delta FROM cover
    UNION ALL SELECT msno, end_date + 1 AS d, -1 AS delta FROM cover
),
per_day AS (SELECT msno, d, sum(delta) AS delta FROM events GROUP BY msno, d),
stepped AS (
    SELECT msno, d, sum(delta) OVER (PARTITION BY msno ORDER BY d ROWS UNBOUNDED PRECEDING) AS depth,
           lead(d) OVER (PARTITION BY msno ORDER BY d) AS next_d
    FROM per_day
)
SELECT msno, CAST(max(depth) AS INTEGER) AS max_depth,
       CAST(coalesce(sum(CASE WHEN depth >= 2 THEN next_d - d END), 0) AS INTEGER) AS overlap_days
FROM stepped GROUP BY msno
