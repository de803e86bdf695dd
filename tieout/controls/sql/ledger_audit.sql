WITH delivered AS (
    SELECT source_file, count(*) AS lines_read, count(*) - count(reason) AS lines_valid,
           count(DISTINCT company_code) AS companies_in, count(DISTINCT order_no) AS orders_in
    FROM $parsed_lines
    GROUP BY ALL
), mapped AS (
    SELECT source_file, ru, sap_cons, p_amount, month(pe) <= $last_month AS is_out
    FROM $postings LEFT JOIN account_map ON sap_local = gl_account
)
SELECT source_file, lines_read, lines_valid, count(is_out) AS rows_mapped, count(*) FILTER (is_out) AS rows_out,
       count(*) FILTER (is_out AND sap_cons IS NULL) AS rows_unmapped,
       coalesce(sum(p_amount) FILTER (is_out), 0) AS amount_out,
       companies_in, count(DISTINCT ru) FILTER (is_out) AS companies_out, orders_in
FROM delivered
LEFT JOIN mapped USING (source_file)
GROUP BY ALL
