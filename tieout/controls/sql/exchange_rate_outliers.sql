WITH rated AS (
    SELECT source_file, row_idx, ru, pe, document_currency, local_currency, amount_doc, p_amount,
           CAST(p_amount AS DOUBLE) / CAST(amount_doc AS DOUBLE) AS rate
    FROM $postings
    WHERE document_currency || local_currency IS NOT NULL AND p_amount IS NOT NULL AND abs(amount_doc) >= 1
)
SELECT *,
       CASE WHEN document_currency = local_currency THEN 1 ELSE quantile_disc(rate, 0.5) OVER market END AS usual_rate
FROM rated
WINDOW market AS (PARTITION BY document_currency, local_currency, date_trunc('month', pe))
QUALIFY abs(rate - usual_rate) > 0.1 * abs(usual_rate)
