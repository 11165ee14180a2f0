WITH TX_CTE, LABEL_PERIODS_CTE
SELECT msno, start_date, end_date, is_indeterminate FROM periods
