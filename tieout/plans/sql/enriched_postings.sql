-- The enriched ledger, with the file and position of each line.
SELECT p.* EXCLUDE (entered_on), '0LIA01' AS au, m.sap_cons AS ac,
       u.unit_name, u.conso_method, u.conso_pct, u.own_pct, u.fin_pct, coalesce(u.scope_code, 'OTHER') AS scope_code,
       u.d_cu, coalesce(partner.conso_method, 'External') AS t1_method, 'F10' AS fl
FROM $clean_postings p
JOIN $parsed_lines line ON line.source_file = p.source_file AND line.row_idx = p.row_idx
LEFT JOIN account_map m ON m.sap_local = p.gl_account
LEFT JOIN $dedupe_scope u ON u.file_month = month(p.pe) AND u.unit_code = p.ru
LEFT JOIN $dedupe_scope partner ON partner.file_month = month(p.pe) AND partner.unit_code = line.named_partner
WHERE month(p.pe) <= $last_month
