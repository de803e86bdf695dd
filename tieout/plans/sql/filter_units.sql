SELECT *
FROM package_lines
WHERE d_ru LIKE '3%'
