WITH MEMBERS_CTE,
c AS (SELECT city, registered_via, count(*) AS members FROM m GROUP BY city, registered_via),
t AS (SELECT city, sum(members) AS total FROM c GROUP BY city)
SELECT c.city, c.registered_via, c.members, c.members / t.total AS share
FROM c JOIN t USING (city) WHERE t.total > 100
