bad AS (
    SELECT DISTINCT msno FROM tx
    WHERE coalesce(is_cancel AND NOT auto_renew, FALSE)
       OR coalesce(NOT is_cancel AND plan_days = 0 AND actual_paid = 0, FALSE)
),
lk_counts AS (
    SELECT list_price, plan_days, count(*) AS rows FROM tx
    WHERE trans_date < DATE '2016-01-01' AND list_price IS NOT NULL AND list_price <> 0
    GROUP BY list_price, plan_days
),
lk AS (
    SELECT list_price AS lk_price, plan_days AS lk_days FROM (
        SELECT *, row_number() OVER (PARTITION BY list_price ORDER BY rows DESC, plan_days ASC) AS rn FROM lk_counts
    ) WHERE rn = 1
),
imp AS (
    SELECT k.msno, k.is_cancel, k.trans_date, k.exp_date, k.list_price,
           CASE WHEN k.plan_days = 0 AND lk.lk_days IS NOT NULL THEN lk.lk_days ELSE k.plan_days END AS plan_days,
           {'paid': k.actual_paid, 'method': k.pay_method, 'renews': k.auto_renew, 'expires': k.exp_date, 'days': k.plan_days} AS terms
    FROM tx k LEFT JOIN lk ON k.plan_days = 0 AND k.actual_paid = lk.lk_price
    WHERE k.msno NOT IN (SELECT msno FROM bad)
),
md AS (
    SELECT *,
           CASE WHEN plan_days = 360 THEN 11 ELSE 12 * (plan_days // 365) + (plan_days % 365) // 30 END AS mm,
           CASE WHEN plan_days = 360 THEN 25 ELSE (plan_days % 365) % 30 END AS dd
    FROM imp
),
xs AS (SELECT *, exp_date - dd + 1 AS xd FROM md),
ys AS (SELECT *, CAST(xd - to_months(mm) AS DATE) AS yd FROM xs),
started AS (
    SELECT msno, is_cancel, trans_date, exp_date, plan_days, list_price, terms,
           CASE WHEN plan_days = 0 THEN NULL WHEN day(yd) < day(xd) THEN yd + 1 ELSE yd END AS st
    FROM ys
),
corrected AS (
    SELECT msno, is_cancel, trans_date, plan_days, list_price, terms,
           CASE WHEN is_cancel THEN NULL WHEN trans_date <= st THEN st ELSE trans_date END AS cs,
           CASE WHEN is_cancel THEN greatest(exp_date, trans_date) ELSE exp_date END AS ce
    FROM started
    WHERE is_cancel OR (st IS NOT NULL AND (trans_date <= st OR (st < trans_date AND trans_date <= exp_date)))
),
ambiguous AS (
    SELECT DISTINCT msno FROM corrected GROUP BY msno, trans_date
    HAVING count(*) >= 3 AND count(*) FILTER (WHERE NOT is_cancel) > 0 AND count(*) FILTER (WHERE is_cancel) > 0
),
rows_ok AS (SELECT * FROM corrected WHERE msno NOT IN (SELECT msno FROM ambiguous)),
cancel_days AS (
    SELECT c.msno, c.trans_date AS day, min(c.ce) AS c,
           (SELECT max(p.cs) FROM rows_ok p WHERE p.msno = c.msno AND p.trans_date = c.trans_date AND NOT p.is_cancel) AS s,
           (SELECT max(p.ce) FROM rows_ok p WHERE p.msno = c.msno AND p.trans_date = c.trans_date AND NOT p.is_cancel) AS e
    FROM rows_ok c WHERE c.is_cancel GROUP BY c.msno, c.trans_date
),
cuts AS (
    SELECT *, CASE WHEN s IS NULL THEN c WHEN c >= e THEN NULL ELSE greatest(c + 1, s) END AS cut FROM cancel_days
),
purchases AS (
    SELECT p.*, (SELECT min(d.day) FROM cancel_days d WHERE d.msno = p.msno AND d.day >= p.trans_date) AS seg_day
    FROM rows_ok p WHERE NOT p.is_cancel
),
periods AS (
    SELECT p.msno, p.cs AS start_date,
           CASE WHEN p.seg_day IS NULL OR k.cut IS NULL THEN p.ce ELSE least(p.ce, k.cut - 1) END AS end_date,
           FALSE AS is_indeterminate, p.plan_days, p.list_price, p.trans_date, p.terms
    FROM purchases p LEFT JOIN cuts k ON k.msno = p.msno AND k.day = p.seg_day
    WHERE p.seg_day IS NULL OR (p.trans_date < p.seg_day AND (k.cut IS NULL OR p.cs < k.cut))
    UNION ALL
    SELECT msno, greatest(c + 1, s) AS start_date, e AS end_date, TRUE AS is_indeterminate, NULL, NULL, NULL, NULL
    FROM cuts WHERE s IS NOT NULL AND c < e
)
