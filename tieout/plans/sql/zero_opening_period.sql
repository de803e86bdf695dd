SELECT * REPLACE (CASE WHEN $year = 2020 AND file_month = 1 THEN 0 ELSE p_amount END AS p_amount)
FROM $normalize_package
