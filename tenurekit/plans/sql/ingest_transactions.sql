WITH TX_CTE
SELECT * FROM tx
