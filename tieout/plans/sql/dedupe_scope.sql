SELECT *
FROM $alias_scope s
WHERE row_idx = (SELECT min(row_idx) FROM scope_rows o WHERE o.file_month = s.file_month AND o.unit_code = s.unit_code)
