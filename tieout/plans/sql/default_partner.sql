SELECT source_file, row_idx, coalesce(named_partner, 'S9999') AS trading_partner
FROM $parsed_lines
