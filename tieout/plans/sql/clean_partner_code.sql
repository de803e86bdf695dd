SELECT source_file, row_idx, trading_partner, named_partner
FROM $parsed_lines
