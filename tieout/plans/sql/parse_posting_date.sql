SELECT source_file, row_idx, pe AS posting_date, entered_on
FROM $parsed_lines
