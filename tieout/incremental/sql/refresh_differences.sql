WITH early_lines AS (
    FROM ledger_lines WHERE received_at < TIMESTAMPTZ '2020-10-15 00:00:00+00'
), earlier AS (
    WITH ledger_lines AS (FROM early_lines) FROM $monthly_differences
)
SELECT ru, ac, fl, au, t1, scope_code, pe, later.ledger_rows - coalesce(earlier.ledger_rows, 0) AS added_rows,
       earlier.difference AS old_difference, later.difference AS new_difference,
       earlier.status AS old_status, later.status AS new_status
FROM $monthly_differences later
LEFT JOIN earlier USING (ru, ac, fl, au, t1, scope_code, pe)
WHERE added_rows > 0
