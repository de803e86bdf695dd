SELECT *
FROM package_lines
WHERE d_t1 IS NULL OR d_t1 <> 'S9999'
