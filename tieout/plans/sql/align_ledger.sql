SELECT * EXCLUDE (received_at)
         RENAME (amount_local AS p_amount, trading_partner AS t1, company_code AS ru, posting_date AS pe),
       '0LIA01' AS au, 'F10' AS fl
FROM ledger_lines
