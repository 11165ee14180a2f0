WITH TX_CTE,
per AS (
    SELECT msno, count(*) AS n, count(*) FILTER (WHERE auto_renew) AS on_, count(*) FILTER (WHERE NOT auto_renew) AS off_
    FROM tx WHERE NOT is_cancel GROUP BY msno
)
SELECT CAST(floor(10 * on_ / n) AS INTEGER) AS bin, count(*) AS members FROM per WHERE on_ > 0 AND off_ > 0 GROUP BY 1
