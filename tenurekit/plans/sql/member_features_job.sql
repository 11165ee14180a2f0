WITH MEMBERS_CTE
SELECT msno, CAST(city AS VARCHAR) AS city, CASE WHEN bd BETWEEN 10 AND 99 THEN bd END AS age, gender,
       CAST(registered_via AS VARCHAR) AS registered_via,
       CAST(datediff('day', registration_date, DATE '2017-02-28') AS INTEGER) AS days_since_init_regist
FROM m
