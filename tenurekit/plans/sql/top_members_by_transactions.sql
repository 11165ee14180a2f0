WITH TX_CTE,
c AS (SELECT msno, count(*) AS rows FROM tx GROUP BY msno)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, msno ASC) AS INTEGER) AS rank, msno, rows
FROM c ORDER BY rows DESC, msno ASC LIMIT 20
