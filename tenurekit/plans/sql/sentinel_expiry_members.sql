WITH TX_CTE,
last_day AS (SELECT msno, max(trans_date) AS d FROM tx GROUP BY msno)
SELECT t.msno,
       count(*) FILTER (WHERE t.exp_date = DATE '1970-01-01') AS sentinel_rows,
       coalesce(bool_or(t.trans_date = l.d AND t.exp_date = DATE '1970-01-01'), FALSE) AS latest_is_sentinel
FROM tx t JOIN last_day l USING (msno)
GROUP BY t.msno
HAVING count(*) FILTER (WHERE t.exp_date = DATE '1970-01-01') > 0
