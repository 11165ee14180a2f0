WITH MEMBERS_CTE,
b AS (
    SELECT CASE WHEN bd < 0 THEN -1 WHEN bd >= 100 THEN 10 ELSE CAST(floor(bd / 10.0) AS INTEGER) END AS bin
    FROM m WHERE bd IS NOT NULL
),
frame AS (SELECT CAST(range AS INTEGER) AS bin FROM range(-1, 11))
SELECT f.bin, CASE WHEN f.bin BETWEEN 0 AND 9 THEN CAST(0.0 + (f.bin + 0.5) * 10.0 AS DOUBLE) END AS centre,
       count(b.bin) AS rows
FROM frame f LEFT JOIN b USING (bin) GROUP BY f.bin
