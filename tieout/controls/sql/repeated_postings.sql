SELECT ru, document_number, gl_account, pe, p_amount, item_no, count(*) AS copies,
       count(DISTINCT source_file) AS file_count, first(source_file ORDER BY received_at, source_file) AS first_file,
       coalesce(sum(p_amount) - p_amount, 0) AS excess_amount
FROM $postings
WHERE ru IS NOT NULL AND document_number IS NOT NULL
GROUP BY ru, document_number, gl_account, pe, p_amount, item_no
HAVING copies > 1
