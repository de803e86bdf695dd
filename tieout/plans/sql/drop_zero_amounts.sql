SELECT *
FROM $project_package
WHERE p_amount IS NULL OR p_amount <> 0
