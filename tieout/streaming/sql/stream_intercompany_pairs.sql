WITH lines AS (FROM $postings WHERE t1 <> 'S9999' AND t1 <> ru)
SELECT s.source_file AS seller_file, s.row_idx AS seller_row_idx,
       b.source_file AS buyer_file, b.row_idx AS buyer_row_idx,
       s.ru AS seller_ru, b.ru AS buyer_ru, s.reference_no, b.amount_doc AS amount, b.pe - s.pe AS days_apart
FROM lines s
JOIN lines b ON b.ru = s.t1 AND b.t1 = s.ru AND b.reference_no = s.reference_no
     AND b.document_currency = s.document_currency AND b.amount_doc = -s.amount_doc
WHERE s.amount_doc < 0 AND abs(b.pe - s.pe) <= 14
