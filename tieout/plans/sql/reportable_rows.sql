-- Signed totals and named-partner amounts that pass the reporting rules.
SELECT file_month, d_ca, d_dp, d_pe, d_ru AS ru, d_ac AS ac,
       CASE WHEN d_ac LIKE 'R%' THEN 'F10' ELSE d_fl END AS fl,
       d_au AS au, d_t1 AS t1,
       CASE WHEN d_ac LIKE 'A%' THEN p_amount ELSE -p_amount END AS p_amount
FROM $undetailed_rows
WHERE file_month BETWEEN 1 AND 12
  AND d_ru LIKE '3%'
  AND d_fl LIKE 'F%' AND d_fl NOT LIKE 'FA%' AND d_fl NOT LIKE 'FB%'
  AND d_t1 IS DISTINCT FROM 'S9999'
  AND (d_ac LIKE 'R%' AND d_fl = 'F99' OR left(d_ac, 1) IN ('A', 'P') AND d_fl <> 'F99')
  AND NOT (d_ac = 'P8800000' AND d_fl = 'F10')
