SELECT DISTINCT source_file, row_idx, ru, pe, unit_name, conso_method, conso_pct, own_pct, fin_pct, scope_code, d_cu
FROM $enriched_postings
