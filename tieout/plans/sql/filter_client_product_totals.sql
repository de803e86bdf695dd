SELECT *
FROM package_lines
WHERE coalesce(d_clientes, d_produtos) IS NULL
