WITH ledger AS (
    SELECT ru, ac, fl, au, t1, scope_code, pe, sum(p_amount) AS amount, count(*) AS n FROM $ledger_by_month GROUP BY ALL
)
SELECT ru, ac, fl, au, t1, scope_code, pe, coalesce(p_amount, 0) AS package_amount,
       coalesce(amount, 0) AS ledger_amount, package_amount - ledger_amount AS difference,
       coalesce(n, 0) AS ledger_rows,
       CASE WHEN n IS NULL THEN 'package_only' WHEN p_amount IS NULL THEN 'ledger_only'
            WHEN difference = 0 THEN 'matched' ELSE 'differs' END AS status
FROM $monthly_package
FULL JOIN ledger USING (ru, ac, fl, au, t1, scope_code, pe)
