WITH MEMBERS_CTE
SELECT CAST(year(registration_date) AS INTEGER) AS year, count(*) AS members,
       count(*) FILTER (WHERE bd = 0) AS bd_zero, count(*) FILTER (WHERE gender IS NULL) AS gender_null,
       count(*) FILTER (WHERE bd = 0 AND gender IS NULL) AS both_missing
FROM m GROUP BY 1
