SELECT source_file, row_idx, gl_account, ac, p_amount
FROM $enriched_postings
