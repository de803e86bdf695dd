WITH laid_out AS (
    SELECT *, sum(abs(p_amount)) OVER (PARTITION BY ru ORDER BY pe, source_file, row_idx) AS reach,
           sum(abs(p_amount)) OVER (PARTITION BY ru) AS unit_total
    FROM $postings
    WHERE ru IS NOT NULL AND p_amount <> 0
)
SELECT source_file, row_idx, ru, document_number, pe, p_amount, count(*) AS hits, unit_total
FROM (SELECT *, unnest(range(1, 50, 2)) AS fiftieths FROM laid_out)
WHERE 50 * (reach - abs(p_amount)) < fiftieths * unit_total AND fiftieths * unit_total <= 50 * reach
GROUP BY ALL
