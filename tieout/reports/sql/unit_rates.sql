WITH entries AS (
    SELECT unit_code AS ru, make_date($year, file_month, 1) AS pe, arg_min_null(d_cu, row_idx) AS currency
    FROM scope_rows
    WHERE file_month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *,
       if(currency = 'EUR', 1.0, (SELECT average_rate FROM exchange_rates r
           WHERE r.currency = e.currency AND average_rate > 0 AND rate_month <= pe
           ORDER BY rate_month DESC, rate_id DESC LIMIT 1)) AS average_rate,
       if(currency = 'EUR', 1.0, (SELECT closing_rate FROM exchange_rates r
           WHERE r.currency = e.currency AND closing_rate > 0 AND rate_month <= pe - INTERVAL 1 MONTH
           ORDER BY rate_month DESC, rate_id DESC LIMIT 1)) AS opening_rate,
       if(currency = 'EUR', 1.0, (SELECT closing_rate FROM exchange_rates r
           WHERE r.currency = e.currency AND closing_rate > 0 AND rate_month <= pe
           ORDER BY rate_month DESC, rate_id DESC LIMIT 1)) AS closing_rate
FROM entries e
