WITH entries AS (
    SELECT 'account_map' AS lookup_table, 0 AS file_month, sap_local AS lookup_key, sap_cons AS target FROM account_map
    UNION ALL
    SELECT 'scope_rows', file_month, unit_code, scope_name FROM scope_rows
), repeated AS (
    SELECT lookup_table, file_month, lookup_key, count(*) AS entries, count(DISTINCT [target]) > 1 AS conflicting
    FROM entries
    WHERE lookup_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
), facts AS (
    SELECT 'account_map' AS lookup_table, 0 AS file_month, gl_account AS lookup_key, p_amount FROM $postings
    UNION ALL
    SELECT 'scope_rows', file_month, ru, p_amount FROM $normalize_package WHERE au IS NOT NULL
)
SELECT repeated.*, count(facts.lookup_key) AS affected_rows, coalesce(sum(p_amount * (entries - 1)), 0) AS extra_amount
FROM repeated
LEFT JOIN facts USING (lookup_table, file_month, lookup_key)
GROUP BY ALL
