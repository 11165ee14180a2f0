WITH TX_CTE
SELECT b.msno, b.trans_date, b.exp_date, b.is_cancel AS is_cancel_v2, a.is_cancel AS is_cancel_v1
FROM (SELECT * FROM tx WHERE release = 2 AND trans_date <= DATE '2017-02-28') b
JOIN (SELECT * FROM tx WHERE release = 1) a
  ON a.msno = b.msno AND a.trans_date = b.trans_date AND a.exp_date = b.exp_date
