SELECT file_month, d_ru AS ru, d_ac AS ac,
       coalesce(sum(p_amount) FILTER (d_fl = 'F00'), 0) AS opening,
       coalesce(sum(p_amount) FILTER (d_fl NOT IN ('F00', 'F99')), 0) AS movements,
       coalesce(sum(p_amount) FILTER (d_fl = 'F99'), 0) AS closing,
       closing - opening - movements AS gap
FROM $undetailed_rows
WHERE d_t1 IS NULL AND d_ru IS NOT NULL AND left(d_ac, 1) IN ('A', 'P')
  AND d_fl LIKE 'F%' AND left(d_fl, 2) NOT IN ('FA', 'FB')
GROUP BY file_month, d_ru, d_ac
HAVING gap <> 0
