WITH logs AS (SELECT DISTINCT * FROM user_logs),
typed AS (
    SELECT *, CAST(try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE) AS log_date FROM logs
)
SELECT msno, log_date, count(*) AS rows,
       CAST(sum(num_25 + num_50 + num_75 + num_985 + num_100) AS BIGINT) AS plays,
       sum(greatest(total_secs, 0.0)) AS secs
FROM typed WHERE log_date IS NOT NULL
GROUP BY msno, log_date
