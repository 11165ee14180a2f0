WITH parts AS (
    SELECT regexp_replace(split_part(line, '|', 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS seq_text,
           CASE WHEN strpos(line, '|') > 0 THEN regexp_replace(split_part(line, '|', 2), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS msno
    FROM cohort_lines
)
SELECT DISTINCT CAST(seq_text AS BIGINT) AS seq, msno FROM parts
WHERE regexp_matches(seq_text, '^[+-]?[0-9]+$') AND msno IS NOT NULL AND msno <> ''
