WITH MEMBERS_CTE
SELECT CAST(10 * floor(bd / 10) AS INTEGER) AS age_band,
       count(*) FILTER (WHERE gender = 'female') AS female,
       count(*) FILTER (WHERE gender = 'male') AS male,
       count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('female', 'male')) AS unknown
FROM m WHERE bd BETWEEN 10 AND 99 GROUP BY 1
