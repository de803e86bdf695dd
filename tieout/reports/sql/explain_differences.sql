WITH candidates AS MATERIALIZED (
    SELECT ru, ac, fl, au, t1, scope_code, pe, difference, p_amount, row_number() OVER () AS id
    FROM $monthly_differences
    JOIN $ledger_by_month USING (ru, ac, fl, au, t1, scope_code, pe)
    WHERE status = 'differs' AND p_amount <> 0
)
SELECT ru, ac, fl, au, t1, scope_code, pe, difference, p_amount AS amount_1, NULL AS amount_2, count(*) AS ways
FROM candidates
WHERE p_amount = -difference
GROUP BY ALL
UNION ALL
SELECT ru, ac, fl, au, t1, scope_code, pe, a.difference, a.p_amount, b.p_amount, count(*)
FROM candidates a
JOIN candidates b USING (ru, ac, fl, au, t1, scope_code, pe)
WHERE b.p_amount = -a.difference - a.p_amount AND (a.p_amount, a.id) < (b.p_amount, b.id)
GROUP BY ALL
