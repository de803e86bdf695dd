WITH seen AS (
    SELECT d_ru AS ru, file_month AS m, 'package' AS kind FROM package_lines
    UNION ALL
    SELECT ru, month(pe), 'ledger' FROM $postings
    UNION ALL
    SELECT unit_code, file_month, 'scope' FROM scope_rows
), grid AS (
    SELECT ru, unnest(range(1, 13)) AS m FROM (SELECT DISTINCT ru FROM seen WHERE ru IS NOT NULL)
)
SELECT ru, m AS file_month, count(*) FILTER (kind = 'package') AS package_rows,
       count(*) FILTER (kind = 'ledger') AS ledger_rows, count(*) FILTER (kind = 'scope') AS scope_entries,
       CASE WHEN count(kind) = 0 THEN 'inactive' WHEN scope_entries = 0 THEN 'not_listed'
            WHEN package_rows = 0 THEN 'no_package' WHEN ledger_rows = 0 THEN 'no_ledger' ELSE 'complete' END AS status
FROM grid
LEFT JOIN seen USING (ru, m)
GROUP BY ru, m
