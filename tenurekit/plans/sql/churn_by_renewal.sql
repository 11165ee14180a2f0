WITH TX_CTE,
ranked AS (
    SELECT msno, exp_date,
           row_number() OVER (PARTITION BY msno ORDER BY trans_date DESC, is_cancel DESC, exp_date DESC) AS rn
    FROM tx WHERE trans_date <= DATE '2017-02-28'
),
scope AS (SELECT msno, exp_date AS expire_date FROM ranked WHERE rn = 1 AND exp_date BETWEEN DATE '2017-02-01' AND DATE '2017-02-28')
SELECT s.msno, s.expire_date,
       NOT EXISTS (
           SELECT 1 FROM tx t WHERE t.msno = s.msno AND NOT t.is_cancel AND t.trans_date > DATE '2017-02-28'
             AND datediff('day', s.expire_date, t.trans_date) <= 29
       ) AS is_churn
FROM scope s
