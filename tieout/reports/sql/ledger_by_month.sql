-- The ledger rows that have a key, dated the first of their month.
SELECT * REPLACE (CAST(date_trunc('month', pe) AS DATE) AS pe)
FROM $enriched_ledger
WHERE ru IS NOT NULL AND ac IS NOT NULL
