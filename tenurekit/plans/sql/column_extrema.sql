WITH TX_CTE,
pair AS (SELECT trans_date, exp_date FROM tx ORDER BY trans_date DESC, exp_date DESC LIMIT 1)
SELECT min(trans_date) AS min_trans_date, max(trans_date) AS max_trans_date,
       min(exp_date) AS min_exp_date, max(exp_date) AS max_exp_date,
       (SELECT trans_date FROM pair) AS pair_trans_date, (SELECT exp_date FROM pair) AS pair_exp_date
FROM tx
