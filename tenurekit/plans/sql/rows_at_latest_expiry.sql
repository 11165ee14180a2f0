WITH TX_CTE,
l AS (SELECT msno, max(exp_date) AS latest FROM tx GROUP BY msno)
SELECT tx.* FROM tx JOIN l ON tx.msno = l.msno AND tx.exp_date = l.latest
