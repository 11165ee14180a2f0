WITH TX_CTE, LABEL_PERIODS_CTE,
logs AS (SELECT DISTINCT *, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM user_logs),
heard AS (SELECT msno, d, sum(num_25 + num_50 + num_75 + num_985 + num_100) AS plays FROM logs WHERE d IS NOT NULL GROUP BY msno, d),
bought AS (
    SELECT DISTINCT msno, start_date, end_date, plan_days, list_price, terms.paid AS paid FROM periods
    WHERE NOT is_indeterminate AND start_date <= end_date AND start_date >= (SELECT min(d) FROM heard) AND end_date <= (SELECT max(d) FROM heard)
),
used AS (
    SELECT b.*, (SELECT count(*) FROM heard h WHERE h.msno = b.msno AND h.d BETWEEN start_date AND end_date) AS active_days,
           coalesce((SELECT sum(plays) FROM heard h WHERE h.msno = b.msno AND h.d BETWEEN start_date AND end_date), 0) AS plays
    FROM bought b
)
SELECT plan_days, list_price, count(*) AS periods, count(*) FILTER (WHERE active_days = 0) AS unused, sum(end_date - start_date + 1) AS days,
       sum(active_days) AS active_days, sum(plays) AS plays, sum(paid) AS paid, sum(paid) / nullif(sum(plays), 0) AS paid_per_play
FROM used GROUP BY plan_days, list_price
