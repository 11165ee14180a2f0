WITH TX_CTE,
c AS (
    SELECT list_price, plan_days, count(*) AS rows FROM tx
    WHERE trans_date < DATE '2016-01-01' AND list_price IS NOT NULL AND list_price <> 0
    GROUP BY list_price, plan_days
),
r AS (SELECT *, row_number() OVER (PARTITION BY list_price ORDER BY rows DESC, plan_days ASC) AS rn FROM c)
SELECT list_price, plan_days, rows FROM r WHERE rn = 1
