WITH package AS (FROM $monthly_package), levels AS (
    SELECT 'unit' AS rollup_level, scope_code, ru, ac, pe, t1, p_amount FROM package
    UNION ALL
    SELECT 'scope', scope_code, NULL, ac, pe, t1, p_amount FROM package
    UNION ALL
    SELECT 'group', NULL, NULL, ac, pe, t1, p_amount FROM package
), sums AS (
    SELECT rollup_level, scope_code, ru, ac, pe, coalesce(sum(p_amount) FILTER (t1 = 'S9999'), 0) AS third_party,
           coalesce(sum(p_amount) FILTER (t1 <> 'S9999'), 0) AS intercompany, sum(p_amount) AS total
    FROM levels
    GROUP BY ALL
)
SELECT *, sum(total) OVER (PARTITION BY rollup_level, scope_code, ru, ac ORDER BY pe) AS ytd_total
FROM sums
