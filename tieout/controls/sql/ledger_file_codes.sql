WITH codes AS (
    SELECT source_file, reason, pe, unnest(['company', 'order']) AS code_kind, unnest([company_code, order_no]) AS code
    FROM $parsed_lines
)
SELECT source_file, code_kind, code, count(*) AS lines_before,
       count(*) FILTER (reason IS NULL AND month(pe) <= $last_month) AS lines_after
FROM codes
WHERE code IS NOT NULL
GROUP BY ALL
