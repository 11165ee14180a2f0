WITH TX_CTE, LABEL_PERIODS_CTE
SELECT msno,
       coalesce(bool_or(NOT is_indeterminate AND start_date <= DATE '2017-02-28' AND end_date >= DATE '2017-02-01'), FALSE) AS in_month,
       coalesce(bool_or(is_indeterminate AND start_date <= DATE '2017-03-31' AND end_date >= DATE '2017-02-01'), FALSE) AS has_indeterminate,
       coalesce(bool_or(NOT is_indeterminate AND start_date <= DATE '2017-02-28' AND end_date >= DATE '2017-02-01'), FALSE)
         AND NOT coalesce(bool_or(is_indeterminate AND start_date <= DATE '2017-03-31' AND end_date >= DATE '2017-02-01'), FALSE) AS eligible
FROM periods GROUP BY msno
