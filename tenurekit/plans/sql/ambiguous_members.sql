WITH TX_CTE
SELECT msno, trans_date, count(*) AS rows,
       count(*) FILTER (WHERE NOT is_cancel) AS purchases, count(*) FILTER (WHERE is_cancel) AS cancellations
FROM tx GROUP BY msno, trans_date
HAVING count(*) >= 3 AND count(*) FILTER (WHERE NOT is_cancel) > 0 AND count(*) FILTER (WHERE is_cancel) > 0
