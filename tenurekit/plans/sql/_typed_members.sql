m AS (
    SELECT msno, city, bd,
           CASE WHEN lower(trim(gender)) = '' THEN NULL ELSE lower(trim(gender)) END AS gender,
           registered_via,
           CASE WHEN length(CAST(registration_init_time AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(registration_init_time AS VARCHAR), '%Y%m%d') AS DATE) END AS registration_date
    FROM members
)
