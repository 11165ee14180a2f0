WITH MEMBERS_CTE,
c AS (
    SELECT count(*) AS members,
           count(*) FILTER (WHERE bd = 0) AS bd_zero, count(*) FILTER (WHERE bd < 0) AS bd_negative,
           count(*) FILTER (WHERE bd > 100) AS bd_over_100, count(*) FILTER (WHERE gender IS NULL) AS gender_null,
           count(*) FILTER (WHERE bd = 0 AND gender IS NULL) AS both_
    FROM m
)
SELECT 'bd_zero' AS condition, members, bd_zero AS matching, 100.0 * bd_zero / members AS percent FROM c
UNION ALL SELECT 'bd_negative', members, bd_negative, 100.0 * bd_negative / members FROM c
UNION ALL SELECT 'bd_over_100', members, bd_over_100, 100.0 * bd_over_100 / members FROM c
UNION ALL SELECT 'gender_null', members, gender_null, 100.0 * gender_null / members FROM c
UNION ALL SELECT 'bd_zero_and_gender_null', members, both_, 100.0 * both_ / members FROM c
