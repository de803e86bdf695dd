WITH accounts AS (
    SELECT scope_code, pe, ru, ac, sum(package_amount) AS package_amount, sum(ledger_amount) AS ledger_amount,
           sum(difference) AS difference
    FROM $monthly_differences
    WHERE ac LIKE 'R%'
    GROUP BY ALL
)
SELECT scope_code, pe, row_number() OVER (PARTITION BY scope_code, pe ORDER BY abs(difference) DESC, ru, ac) AS rank_no,
       ru, ac, package_amount, ledger_amount, difference,
       abs(difference) / sum(abs(difference)) OVER (PARTITION BY scope_code, pe) AS gross_share
FROM accounts
WHERE difference <> 0
QUALIFY rank_no <= 10
