SELECT source_file, row_idx, company_code, document_number, reason,
       CASE reason WHEN 'bad_date' THEN posting_date WHEN 'bad_amount_local' THEN amount_local
                   WHEN 'bad_amount_doc' THEN amount_doc WHEN 'bad_amount_gl' THEN amount_gl END AS bad_value
FROM $parsed_lines
WHERE reason IS NOT NULL
