WITH TX_CTE,
per AS (SELECT msno, count(*) AS n, count(*) FILTER (WHERE is_cancel) AS c FROM tx GROUP BY msno),
s AS (SELECT (p.c + 1.0) / (p.n + 2.0) AS score, t.is_churn = 1 AS label FROM per p JOIN train t USING (msno)),
pos AS (SELECT score FROM s WHERE label),
neg AS (SELECT score FROM s WHERE NOT label),
w AS (
    SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) AS w
    FROM pos, neg
)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
       CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN (SELECT w FROM w) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
FROM (SELECT 1)
