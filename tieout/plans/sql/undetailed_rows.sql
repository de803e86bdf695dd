-- Raw package rows that belong to no breakdown.
SELECT *
FROM package_lines
WHERE coalesce(d_clientes, d_produtos, d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu) IS NULL
