WITH MEMBERS_CTE
SELECT 'msno' AS column_name, count(*) FILTER (WHERE msno IS NULL) AS nulls FROM m
UNION ALL SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM m
UNION ALL SELECT 'bd', count(*) FILTER (WHERE bd IS NULL) FROM m
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL) FROM m
UNION ALL SELECT 'registered_via', count(*) FILTER (WHERE registered_via IS NULL) FROM m
UNION ALL SELECT 'registration_date', count(*) FILTER (WHERE registration_date IS NULL) FROM m
