WITH logs AS (SELECT DISTINCT * FROM user_logs),
typed AS (
    SELECT msno, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d,
           num_25, num_50, num_75, num_985, num_100, num_unq, greatest(total_secs, 0.0) AS secs
    FROM logs
),
recent AS (SELECT * FROM typed WHERE d BETWEEN DATE '2017-02-28' - 83 AND DATE '2017-02-28'),
horizons AS (SELECT * FROM (VALUES (1), (2), (4), (6), (9), (12)) h(weeks)),
sums AS (
    SELECT r.msno, h.weeks,
           CAST(count(DISTINCT r.d) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS INTEGER) AS active_days,
           sum(r.num_25) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS s25,
           sum(r.num_50) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS s50,
           sum(r.num_75) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS s75,
           sum(r.num_985) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS s985,
           sum(r.num_100) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS s100,
           sum(r.num_unq) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS sunq,
           sum(r.secs) FILTER (WHERE r.d > DATE '2017-02-28' - 7 * h.weeks) AS ssecs
    FROM recent r CROSS JOIN horizons h
    GROUP BY r.msno, h.weeks
),
means AS (
    SELECT msno, weeks, active_days,
           CASE WHEN active_days > 0 THEN s25 / active_days END AS m25,
           CASE WHEN active_days > 0 THEN s50 / active_days END AS m50,
           CASE WHEN active_days > 0 THEN s75 / active_days END AS m75,
           CASE WHEN active_days > 0 THEN s985 / active_days END AS m985,
           CASE WHEN active_days > 0 THEN s100 / active_days END AS m100,
           CASE WHEN active_days > 0 THEN sunq / active_days END AS munq,
           CASE WHEN active_days > 0 THEN ssecs / active_days END AS msecs
    FROM sums
),
tot AS (SELECT *, m25 + m50 + m75 + m985 + m100 AS mtotal FROM means)
SELECT msno, weeks, active_days, m25, m50, m75, m985, m100, munq, msecs, mtotal,
       m25 / nullif(mtotal, 0) AS r25, m50 / nullif(mtotal, 0) AS r50, m75 / nullif(mtotal, 0) AS r75,
       m985 / nullif(mtotal, 0) AS r985, m100 / nullif(mtotal, 0) AS r100, munq / nullif(mtotal, 0) AS runq,
       (m25 + m50 + m75) / nullif(mtotal, 0) AS r25_50_75, (m985 + m100) / nullif(mtotal, 0) AS r985_100,
       (m25 + m50) / nullif(mtotal, 0) AS r25_50,
       m25 / nullif(m50 + m75 + m985 + m100, 0) AS o25,
       (m25 + m50) / nullif(m75 + m985 + m100, 0) AS o25_50,
       (m25 + m50 + m75) / nullif(m985 + m100, 0) AS o25_50_75,
       (m25 + m50 + m75 + m985) / nullif(m100, 0) AS o25_75_985
FROM tot
