SELECT gl_account,
       CASE WHEN gl_account IS NULL THEN 'no_account'
            WHEN gl_account IN (SELECT sap_local FROM account_map) THEN 'no_target' ELSE 'not_in_map' END AS reason,
       count(*) AS line_count, count(DISTINCT ru) AS unit_count, coalesce(sum(p_amount), 0) AS amount,
       coalesce(sum(abs(p_amount)), 0) AS gross_amount, min(pe) AS first_pe, max(pe) AS last_pe
FROM $clean_postings
WHERE NOT EXISTS (FROM account_map WHERE sap_local = gl_account AND sap_cons IS NOT NULL)
GROUP BY gl_account
