SELECT *
FROM package_lines
WHERE left(d_ac, 1) IN ('A', 'P', 'R')
