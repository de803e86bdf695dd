SELECT p.* EXCLUDE (entered_on)
FROM $clean_postings p
JOIN ledger_lines l ON l.source_file = p.source_file AND l.row_idx = p.row_idx
QUALIFY p.ru IS NULL OR p.document_number IS NULL
     OR rank() OVER (PARTITION BY p.ru, p.document_number, year(p.pe)
                     ORDER BY l.received_at DESC, p.source_file DESC) = 1
