SELECT file_month, least(ru, t1) AS unit_a, greatest(ru, t1) AS unit_b,
       CASE WHEN ac LIKE 'R%' THEN 'result' ELSE 'balance' END AS statement_kind,
       coalesce(sum(p_amount) FILTER (ru < t1), 0) AS amount_a, coalesce(sum(p_amount) FILTER (ru > t1), 0) AS amount_b,
       amount_a + amount_b AS gap,
       CASE WHEN count(DISTINCT ru) = 1 THEN 'one_sided' WHEN abs(gap) < 1 THEN 'matched' ELSE 'differs' END AS status
FROM $normalize_package
WHERE t1 LIKE '3%' AND t1 <> ru
GROUP BY file_month, unit_a, unit_b, statement_kind
