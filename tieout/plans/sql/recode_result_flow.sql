SELECT * REPLACE (CASE WHEN ac LIKE 'R%' THEN 'F10' ELSE fl END AS fl)
FROM $project_package
