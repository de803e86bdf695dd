SELECT *
FROM package_lines
WHERE d_fl LIKE 'F%' AND left(d_fl, 2) NOT IN ('FA', 'FB')
