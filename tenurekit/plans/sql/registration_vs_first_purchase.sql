WITH TX_CTE, MEMBERS_CTE,
r AS (SELECT CAST(year(registration_date) AS INTEGER) AS year, count(*) AS registered FROM m WHERE registration_date IS NOT NULL GROUP BY 1),
f AS (
    SELECT CAST(year(first) AS INTEGER) AS year, count(*) AS first_purchases
    FROM (SELECT msno, min(trans_date) AS first FROM tx WHERE NOT is_cancel GROUP BY msno) GROUP BY 1
)
SELECT coalesce(r.year, f.year) AS year, coalesce(registered, 0) AS registered, coalesce(first_purchases, 0) AS first_purchases
FROM r FULL OUTER JOIN f ON r.year = f.year
