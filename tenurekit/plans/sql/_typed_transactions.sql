raw_tx AS (
    SELECT *, 1 AS release FROM transactions
    UNION ALL
    SELECT *, 2 AS release FROM transactions_v2
),
parsed_tx AS (
    SELECT *,
           CASE WHEN length(CAST(transaction_date AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(transaction_date AS VARCHAR), '%Y%m%d') AS DATE) END AS p_trans,
           CASE WHEN length(CAST(membership_expire_date AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(membership_expire_date AS VARCHAR), '%Y%m%d') AS DATE) END AS p_exp
    FROM raw_tx
),
tx AS (
    SELECT msno,
           payment_method_id AS pay_method,
           payment_plan_days AS plan_days,
           plan_list_price AS list_price,
           actual_amount_paid AS actual_paid,
           CASE is_auto_renew WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS auto_renew,
           p_trans AS trans_date,
           p_exp AS exp_date,
           CASE is_cancel WHEN 1 THEN TRUE WHEN 0 THEN FALSE END AS is_cancel,
           release
    FROM parsed_tx
    WHERE p_trans IS NOT NULL AND p_exp IS NOT NULL
)
