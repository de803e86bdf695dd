SELECT source_file, row_idx, p_amount, line_text, t1, gl_account, profit_center, amount_doc, order_no,
       fiscal_period, ru, wbs_element, purchasing_document, material, amount_gl, assignment_no, flow_type,
       document_date, document_number, document_type, user_name, account_no, cost_center, asset_no, customer_no,
       vendor_no, document_currency, header_text, entry_date, local_currency, pe, reference_no, reversed_with,
       item_no, entered_on
FROM $postings
