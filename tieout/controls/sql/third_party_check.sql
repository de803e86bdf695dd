SELECT file_month, d_ru AS ru, d_ac AS ac, d_fl AS fl, d_au AS au,
       coalesce(sum(p_amount) FILTER (d_t1 IS NULL), 0) AS total_amount,
       coalesce(sum(p_amount) FILTER (d_t1 <> 'S9999'), 0) AS partner_amount,
       coalesce(sum(p_amount) FILTER (d_t1 = 'S9999'), 0) AS reported_amount,
       reported_amount - total_amount + partner_amount AS gap,
       CASE WHEN count(d_t1) = count(*) THEN 'no_total'
            WHEN count(*) FILTER (d_t1 = 'S9999') > 0 AND gap <> 0 THEN 'third_party_differs' END AS finding
FROM $undetailed_rows
WHERE d_ru || d_ac || d_fl || d_au IS NOT NULL
GROUP BY file_month, d_ru, d_ac, d_fl, d_au
HAVING finding IS NOT NULL
