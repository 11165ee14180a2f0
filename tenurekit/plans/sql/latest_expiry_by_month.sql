WITH TX_CTE,
l AS (SELECT msno, max(exp_date) AS latest FROM tx GROUP BY msno)
SELECT CAST(date_trunc('month', latest) AS DATE) AS month, count(*) AS members FROM l GROUP BY 1
