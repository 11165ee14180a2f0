WITH TX_CTE, MEMBERS_CTE
SELECT * FROM m WHERE msno NOT IN (SELECT msno FROM tx)
