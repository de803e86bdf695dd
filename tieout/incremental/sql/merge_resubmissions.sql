WITH winners AS (
    SELECT * EXCLUDE (submission_id, submitted_at)
    FROM package_resubmissions
    WHERE d_ru IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY file_month, d_ru ORDER BY submitted_at DESC, submission_id DESC) = 1
), merged AS (
    FROM package_lines ANTI JOIN winners USING (file_month, d_ru)
    UNION ALL BY NAME
    FROM winners
), restated AS (
    WITH package_lines AS (FROM merged) FROM $monthly_package
)
SELECT ru, ac, fl, au, t1, scope_code, pe, published.p_amount AS old_amount, restated.p_amount AS new_amount,
       CASE WHEN old_amount IS NULL THEN 'insert' WHEN new_amount IS NULL THEN 'delete' ELSE 'update' END AS change_kind
FROM $monthly_package published
FULL JOIN restated USING (ru, ac, fl, au, t1, scope_code, pe)
WHERE old_amount IS DISTINCT FROM new_amount
