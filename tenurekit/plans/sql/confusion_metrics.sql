WITH TX_CTE,
per AS (SELECT msno, count(*) AS n, count(*) FILTER (WHERE is_cancel) AS c FROM tx GROUP BY msno),
s AS (SELECT (p.c + 1.0) / (p.n + 2.0) > 0.5 AS predicted, t.is_churn = 1 AS label FROM per p JOIN train t USING (msno)),
k AS (
    SELECT count(*) FILTER (WHERE predicted AND label) AS tp, count(*) FILTER (WHERE predicted AND NOT label) AS fp,
           count(*) FILTER (WHERE NOT predicted AND NOT label) AS tn, count(*) FILTER (WHERE NOT predicted AND label) AS fn
    FROM s
)
SELECT tp, fp, tn, fn,
       (tp + tn) / NULLIF(CAST(tp + fp + tn + fn AS DOUBLE), 0) AS accuracy,
       tp / NULLIF(CAST(tp + fn AS DOUBLE), 0) AS sensitivity,
       tp / NULLIF(CAST(tp + fp AS DOUBLE), 0) AS precision
FROM k
