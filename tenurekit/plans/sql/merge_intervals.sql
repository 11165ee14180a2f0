WITH TX_CTE, LABEL_PERIODS_CTE,
cover AS (SELECT msno, start_date, end_date FROM periods WHERE NOT is_indeterminate AND start_date <= end_date),
marked AS (
    SELECT *, CASE WHEN max(end_date) OVER (PARTITION BY msno ORDER BY start_date, end_date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1 >= start_date
                   THEN 0 ELSE 1 END AS brk
    FROM cover
),
grouped AS (SELECT *, sum(brk) OVER (PARTITION BY msno ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS g FROM marked)
SELECT msno, min(start_date) AS start_date, max(end_date) AS end_date FROM grouped GROUP BY msno, g
