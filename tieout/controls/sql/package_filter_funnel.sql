SELECT file_month,
       CASE
           WHEN coalesce(d_clientes, d_produtos) IS NOT NULL THEN 'client_product'
           WHEN d_ac IS NULL OR left(d_ac, 1) NOT IN ('A', 'P', 'R') THEN 'account_class'
           WHEN d_fl IS NULL OR d_fl NOT LIKE 'F%' OR left(d_fl, 2) IN ('FA', 'FB') THEN 'flow'
           WHEN d_t1 = 'S9999' THEN 'third_party'
           WHEN coalesce(d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu) IS NOT NULL THEN 'breakdown'
           WHEN d_ac = 'P8800000' AND d_fl = 'F10' OR d_ac NOT LIKE 'R%' AND d_fl = 'F99'
                OR d_ac LIKE 'R%' AND d_fl <> 'F99' THEN 'account_flow'
           WHEN d_ru IS NULL OR d_ru NOT LIKE '3%' THEN 'unit'
           ELSE 'kept'
       END AS outcome,
       count(*) AS row_count, coalesce(sum(p_amount), 0) AS amount
FROM package_lines
GROUP BY ALL
