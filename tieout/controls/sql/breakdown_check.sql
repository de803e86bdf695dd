WITH cells AS (
    SELECT *, list_count([d_clientes, d_produtos, d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu]) AS filled
    FROM package_lines
    WHERE d_t1 IS NULL AND d_ru || d_ac || d_fl || d_au IS NOT NULL
), details AS (
    SELECT file_month, d_ru, d_ac, d_fl, d_au, breakdown,
           count(DISTINCT member) AS members, coalesce(sum(p_amount), 0) AS detail_amount
    FROM cells UNPIVOT (member FOR breakdown IN (d_clientes, d_produtos, d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu))
    WHERE filled = 1
    GROUP BY ALL
), totals AS (
    SELECT file_month, d_ru, d_ac, d_fl, d_au, sum(p_amount) AS amount FROM cells WHERE filled = 0 GROUP BY ALL
)
SELECT file_month, d_ru AS ru, d_ac AS ac, d_fl AS fl, d_au AS au, breakdown, members, detail_amount,
       coalesce(amount, 0) AS total_amount, detail_amount - total_amount AS gap
FROM details
LEFT JOIN totals USING (file_month, d_ru, d_ac, d_fl, d_au)
WHERE gap <> 0
