SELECT source_file, row_idx, ru, pe, p_amount
FROM $postings
WHERE month(pe) <= $last_month
