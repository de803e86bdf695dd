WITH series AS (
    SELECT ru, ac, unnest([t1, NULL]) AS partner, pe, p_amount
    FROM $enriched_ledger
    WHERE year(pe) = $year AND ru IS NOT NULL AND ac LIKE 'R%'
)
SELECT file_month, ru AS d_ru, ac AS d_ac, 'F99' AS d_fl, '0LIA01' AS d_au, partner AS d_t1,
       -coalesce(sum(p_amount), 0) AS p_amount
FROM (SELECT *, unnest(range(month(pe), 13)) AS file_month FROM series)
GROUP BY ALL
