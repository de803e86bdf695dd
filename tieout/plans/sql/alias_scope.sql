SELECT s.*, coalesce(a.scope_code, 'OTHER') AS scope_code
FROM scope_rows s
LEFT JOIN scope_aliases a ON a.scope_name = s.scope_name
