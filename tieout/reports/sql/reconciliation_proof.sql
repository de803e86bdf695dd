WITH package AS (
    SELECT scope_code, pe, sum(p_amount) AS amount FROM $monthly_package GROUP BY ALL
), published AS (
    SELECT scope_code, CAST(date_trunc('month', pe) AS DATE) AS pe, p_amount, row_source = 'SAP' AS is_line,
           ru IS NULL OR ac IS NULL AS has_no_key
    FROM $reconciliation
)
SELECT scope_code, pe, coalesce(package.amount, 0) AS package_amount,
       coalesce(sum(p_amount) FILTER (is_line), 0) AS ledger_amount,
       coalesce(sum(p_amount) FILTER (has_no_key), 0) AS unoffset_amount, count(*) FILTER (has_no_key) AS unoffset_rows,
       coalesce(sum(p_amount) FILTER (NOT is_line), 0) AS difference_amount,
       coalesce(sum(abs(p_amount)) FILTER (NOT is_line), 0) AS gross_difference,
       count(*) FILTER (NOT is_line) AS difference_rows
FROM published
LEFT JOIN package USING (scope_code, pe)
GROUP BY ALL
