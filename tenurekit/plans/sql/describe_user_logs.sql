SELECT 'num_25' AS column_name, count(num_25) AS count, avg(num_25) AS mean, stddev_samp(num_25) AS stddev, CAST(min(num_25) AS DOUBLE) AS min, CAST(max(num_25) AS DOUBLE) AS max FROM user_logs
UNION ALL SELECT 'num_50', count(num_50), avg(num_50), stddev_samp(num_50), min(num_50), max(num_50) FROM user_logs
UNION ALL SELECT 'num_75', count(num_75), avg(num_75), stddev_samp(num_75), min(num_75), max(num_75) FROM user_logs
UNION ALL SELECT 'num_985', count(num_985), avg(num_985), stddev_samp(num_985), min(num_985), max(num_985) FROM user_logs
UNION ALL SELECT 'num_100', count(num_100), avg(num_100), stddev_samp(num_100), min(num_100), max(num_100) FROM user_logs
UNION ALL SELECT 'num_unq', count(num_unq), avg(num_unq), stddev_samp(num_unq), min(num_unq), max(num_unq) FROM user_logs
UNION ALL SELECT 'total_secs', count(total_secs), avg(total_secs), stddev_samp(total_secs), min(total_secs), max(total_secs) FROM user_logs
