-- The valid ledger lines, typed.
SELECT * REPLACE (
           try_cast(replace(amount_doc, ',', '') AS DECIMAL(24, 6)) AS amount_doc,
           try_cast(replace(amount_gl, ',', '') AS DECIMAL(24, 6)) AS amount_gl),
       try_cast(replace(amount_local, ',', '') AS DECIMAL(24, 6)) AS p_amount,
       company_code AS ru,
       coalesce(named_partner, 'S9999') AS t1
FROM $parsed_lines
WHERE reason IS NULL
