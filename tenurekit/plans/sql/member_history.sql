WITH TX_CTE
SELECT * FROM tx WHERE contains(msno, 'Zz')
