WITH TX_CTE
SELECT msno, count(*) AS rows FROM tx WHERE msno NOT IN (SELECT msno FROM members WHERE msno IS NOT NULL) GROUP BY msno
