-- A row counts once for every time that its unit is listed under a scope in its month.
SELECT n.* REPLACE (CAST(n.p_amount * coalesce(s.listings, 1) AS DECIMAL(38, 6)) AS p_amount),
       coalesce(s.scope_code, 'OTHER') AS scope_code
FROM $normalize_package n
LEFT JOIN (SELECT file_month, unit_code, scope_code, count(*) AS listings FROM $alias_scope GROUP BY ALL) s
  ON s.file_month = n.file_month AND s.unit_code = n.ru
