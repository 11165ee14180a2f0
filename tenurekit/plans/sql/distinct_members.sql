SELECT 'transactions' AS source, count(DISTINCT msno) AS members FROM transactions
UNION ALL SELECT 'transactions_v2', count(DISTINCT msno) FROM transactions_v2
UNION ALL SELECT 'all_transactions', count(DISTINCT msno) FROM (SELECT msno FROM transactions UNION ALL SELECT msno FROM transactions_v2)
UNION ALL SELECT 'members', count(DISTINCT msno) FROM members
UNION ALL SELECT 'user_logs', count(DISTINCT msno) FROM user_logs
UNION ALL SELECT 'train', count(DISTINCT msno) FROM train
UNION ALL SELECT 'ext_labels', count(DISTINCT msno) FROM ext_labels
