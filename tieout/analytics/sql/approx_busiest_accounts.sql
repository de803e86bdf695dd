SELECT company_code, gl_account, count(*) AS line_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM ledger_lines
WHERE company_code IS NOT NULL AND gl_account IS NOT NULL
GROUP BY company_code, gl_account
QUALIFY line_estimate * 1000 >= total_lines
