SELECT *
FROM package_lines
WHERE (d_ac LIKE 'R%' AND d_fl = 'F99' OR d_ac NOT LIKE 'R%' AND d_fl <> 'F99')
  AND NOT (d_ac = 'P8800000' AND d_fl = 'F10')
