SELECT * EXCLUDE (file_month), make_date($year, file_month, 1) AS pe
FROM $normalize_package
