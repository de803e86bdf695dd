WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ru, t1, reference_no, document_currency, amount_doc
                                 ORDER BY pe, source_file, row_idx) AS n
    FROM $postings
    WHERE reference_no || document_currency IS NOT NULL AND amount_doc <> 0 AND t1 <> 'S9999' AND t1 <> ru
)
SELECT a.source_file, a.row_idx, a.ru, a.t1, a.reference_no, a.pe, a.amount_doc,
       b.source_file AS match_file, b.row_idx AS match_row_idx, b.pe - a.pe AS days_apart
FROM numbered a
LEFT JOIN numbered b ON b.ru = a.t1 AND b.t1 = a.ru AND b.reference_no = a.reference_no
     AND b.document_currency = a.document_currency AND b.amount_doc = -a.amount_doc AND b.n = a.n
