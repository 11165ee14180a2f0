WITH TX_CTE,
ids AS (
    SELECT DISTINCT regexp_replace(split_part(line, '|', 2), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS msno
    FROM cohort_lines WHERE strpos(line, '|') > 0
),
ok AS (SELECT msno FROM ids WHERE msno <> '')
SELECT ok.msno, t.pay_method, t.plan_days, t.list_price, t.actual_paid, t.auto_renew, t.trans_date, t.exp_date, t.is_cancel
FROM (SELECT * FROM tx WHERE release = 1) t RIGHT JOIN ok ON t.msno = ok.msno
