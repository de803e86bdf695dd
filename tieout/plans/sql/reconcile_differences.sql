WITH ledger AS (
    SELECT ru, ac, fl, au, t1, scope_code, pe, sum(p_amount) AS amount
    FROM $enriched_ledger
    WHERE ru IS NOT NULL AND ac IS NOT NULL
    GROUP BY ALL
)
SELECT ru, ac, fl, au, t1, scope_code, pe, coalesce(p.p_amount, 0) - coalesce(ledger.amount, 0) AS p_amount
FROM $monthly_package p
FULL JOIN ledger USING (ru, ac, fl, au, t1, scope_code, pe)
