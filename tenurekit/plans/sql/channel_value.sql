WITH TX_CTE,
events AS (SELECT DISTINCT * EXCLUDE (release) FROM tx WHERE NOT is_cancel),
starts AS (SELECT msno, min(trans_date) AS day0 FROM events GROUP BY msno),
points AS (
    SELECT s.msno, day0, registered_via, CAST(n * 30 AS INTEGER) AS days_later
    FROM starts s LEFT JOIN members m ON m.msno = s.msno, range(0, 10000) t(n)
    WHERE day0 + CAST(n * 30 AS INTEGER) <= (SELECT max(trans_date) FROM tx)
)
SELECT registered_via, days_later, count(DISTINCT p.msno) AS members, sum(actual_paid) AS paid, sum(actual_paid) / count(DISTINCT p.msno) AS paid_per_member
FROM points p JOIN events e ON e.msno = p.msno AND e.trans_date <= day0 + days_later GROUP BY registered_via, days_later
