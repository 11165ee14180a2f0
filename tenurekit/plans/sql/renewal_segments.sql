WITH TX_CTE,
per AS (
    SELECT msno, count(*) AS rows, count(*) FILTER (WHERE coalesce(auto_renew, FALSE)) AS on_
    FROM tx GROUP BY msno
),
seg AS (SELECT CASE WHEN on_ = rows THEN 'always' WHEN on_ = 0 THEN 'never' ELSE 'sometimes' END AS segment, rows FROM per),
frame AS (SELECT * FROM (VALUES ('always'), ('never'), ('sometimes')) t(segment)),
c AS (SELECT segment, count(*) AS members, sum(rows) AS rows FROM seg GROUP BY segment)
SELECT f.segment, coalesce(c.members, 0) AS members, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       coalesce(c.members, 0) / (SELECT count(*) FROM per) AS member_share
FROM frame f LEFT JOIN c USING (segment)
