SELECT DISTINCT source_file, row_idx, t1, pe, t1_method
FROM $enriched_postings
