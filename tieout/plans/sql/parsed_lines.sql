-- Every raw ledger line, with its dates, its repaired partner and the reason for rejecting it, if any.
WITH dated AS (
    SELECT *,
           list_transform([posting_date, entry_date], lambda d: CAST(CASE
               WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d')
               WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d')
               WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y')
           END AS DATE)) AS days
    FROM ledger_lines
)
SELECT * EXCLUDE (days),
       CASE WHEN year(days[1]) >= 1900 THEN days[1] END AS pe,
       CASE WHEN year(days[2]) >= 1900 THEN days[2] END AS entered_on,
       nullif(regexp_replace(trading_partner, '\.0\z', ''), 'nan') AS named_partner,
       CASE
           WHEN posting_date IS NULL THEN 'missing_date'
           WHEN pe IS NULL THEN 'bad_date'
           WHEN replace(amount_local, ',', '') NOT SIMILAR TO '-?[0-9]{1,18}(\.[0-9]{1,6})?' THEN 'bad_amount_local'
           WHEN replace(amount_doc, ',', '') NOT SIMILAR TO '-?[0-9]{1,18}(\.[0-9]{1,6})?' THEN 'bad_amount_doc'
           WHEN replace(amount_gl, ',', '') NOT SIMILAR TO '-?[0-9]{1,18}(\.[0-9]{1,6})?' THEN 'bad_amount_gl'
       END AS reason
FROM dated
