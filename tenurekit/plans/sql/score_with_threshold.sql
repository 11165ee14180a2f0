WITH TX_CTE,
per AS (SELECT msno, count(*) AS n, count(*) FILTER (WHERE is_cancel) AS c FROM tx GROUP BY msno),
s AS (SELECT p.msno, (p.c + 1.0) / (p.n + 2.0) AS score, t.is_churn = 1 AS label FROM per p JOIN train t USING (msno))
SELECT msno, score, label, score > 0.5 AS predicted FROM s
