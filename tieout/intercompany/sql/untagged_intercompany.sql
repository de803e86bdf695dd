WITH lines AS (
    SELECT *, coalesce(vendor_no, customer_no) AS party,
           count(*) OVER (PARTITION BY ru, coalesce(vendor_no, customer_no)) AS party_lines
    FROM $postings
), usual AS (
    SELECT ru, party, t1 AS suggested_t1, count(*) AS tagged_lines
    FROM lines
    WHERE t1 <> 'S9999'
    GROUP BY ALL
    HAVING count(*) >= 5 AND count(*) * 5 >= max(party_lines) * 4
)
SELECT source_file, row_idx, ru, party, pe, p_amount, suggested_t1, tagged_lines, party_lines
FROM lines
JOIN usual USING (ru, party)
WHERE t1 = 'S9999'
