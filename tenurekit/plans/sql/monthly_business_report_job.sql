WITH TX_CTE, LABEL_PERIODS_CTE,
cover AS (SELECT DISTINCT msno, start_date, end_date FROM periods WHERE NOT is_indeterminate AND start_date <= end_date),
marked AS (
    SELECT *, coalesce(max(end_date) OVER (PARTITION BY msno ORDER BY start_date, end_date
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 5 < start_date, TRUE) AS brk
    FROM cover
),
grouped AS (SELECT *, count(*) FILTER (WHERE brk) OVER (PARTITION BY msno ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS g FROM marked),
stays AS (SELECT msno, g, min(start_date) AS s, max(end_date) AS e FROM grouped GROUP BY msno, g),
months AS (
    SELECT CAST(m AS DATE) AS a, last_day(m) AS b
    FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(s) FROM stays)), (SELECT max(trans_date) FROM tx), INTERVAL 1 MONTH)) AS m)
),
members_in AS (
    SELECT a, count(*) FILTER (WHERE s <= b AND e >= b) AS subscribers,
           count(*) FILTER (WHERE s BETWEEN a AND b AND g = 1) AS joined,
           count(*) FILTER (WHERE s BETWEEN a AND b AND g > 1) AS returned,
           count(*) FILTER (WHERE e + 1 BETWEEN a AND b) AS left_service
    FROM months LEFT JOIN stays ON s <= b AND e + 1 >= a GROUP BY a
),
events AS (SELECT DISTINCT * EXCLUDE (release) FROM tx WHERE NOT is_cancel),
money AS (SELECT date_trunc('month', trans_date) AS a, sum(actual_paid) AS paid FROM events GROUP BY 1),
bought AS (SELECT DISTINCT * FROM periods WHERE NOT is_indeterminate AND start_date <= end_date),
earnings AS (
    SELECT a, sum(terms.paid * (least(end_date, b) - greatest(start_date, a) + 1) / plan_days) AS earned
    FROM months JOIN bought ON start_date <= b AND end_date >= a GROUP BY a
),
logs AS (
    SELECT DISTINCT *, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM user_logs
),
heard AS (
    SELECT date_trunc('month', d) AS a, count(DISTINCT msno) AS listeners, sum(num_25 + num_50 + num_75 + num_985 + num_100) AS plays
    FROM logs WHERE d IS NOT NULL GROUP BY 1
)
SELECT m.a AS month, subscribers, joined, returned, left_service, coalesce(paid, 0) AS paid, coalesce(earned, 0) AS earned,
       coalesce(listeners, 0) AS listeners, coalesce(plays, 0) AS plays
FROM months m JOIN members_in USING (a) LEFT JOIN money USING (a) LEFT JOIN earnings USING (a) LEFT JOIN heard USING (a)
