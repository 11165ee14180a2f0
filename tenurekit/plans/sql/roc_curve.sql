WITH TX_CTE,
per AS (SELECT msno, count(*) AS n, count(*) FILTER (WHERE is_cancel) AS c FROM tx GROUP BY msno),
s AS (SELECT (p.c + 1.0) / (p.n + 2.0) AS score, t.is_churn = 1 AS label FROM per p JOIN train t USING (msno)),
tot AS (SELECT count(*) FILTER (WHERE label) AS P, count(*) FILTER (WHERE NOT label) AS N FROM s),
t AS (SELECT DISTINCT score AS threshold FROM s)
SELECT t.threshold,
       CASE WHEN tot.P > 0 AND tot.N > 0 THEN (SELECT count(*) FROM s WHERE s.label AND s.score >= t.threshold) / CAST(tot.P AS DOUBLE) END AS tpr,
       CASE WHEN tot.P > 0 AND tot.N > 0 THEN (SELECT count(*) FROM s WHERE NOT s.label AND s.score >= t.threshold) / CAST(tot.N AS DOUBLE) END AS fpr
FROM t, tot
UNION ALL
SELECT NULL, CASE WHEN P > 0 AND N > 0 THEN 0.0 END, CASE WHEN P > 0 AND N > 0 THEN 0.0 END FROM tot
