SELECT source_file, row_idx, p_amount AS amount_local, amount_doc, amount_gl
FROM $postings
