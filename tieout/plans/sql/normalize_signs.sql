SELECT * REPLACE (CASE WHEN left(ac, 1) IN ('P', 'R') THEN -p_amount ELSE p_amount END AS p_amount)
FROM $project_package
