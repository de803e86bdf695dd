SELECT DISTINCT ru, document_number, item_no, gl_account, t1, pe, p_amount
FROM $postings
WHERE ru IS NOT NULL AND document_number IS NOT NULL
