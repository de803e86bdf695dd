WITH numbers AS (
    SELECT DISTINCT company_code, try_cast(document_number AS BIGINT) AS n
    FROM ledger_lines
    WHERE company_code IS NOT NULL AND document_number SIMILAR TO '[0-9]{1,18}'
)
SELECT company_code, CAST(NULL AS INTEGER) AS year,
       n + 1 AS first_missing, following - 1 AS last_missing, following - n - 1 AS missing_count
FROM (SELECT *, lead(n) OVER (PARTITION BY company_code ORDER BY n) AS following FROM numbers)
WHERE following > n + 1
