SELECT scope_code, CAST(date_trunc('month', pe) AS DATE) AS pe, conso_method, t1_method, count(*) AS row_count,
       coalesce(sum(p_amount) FILTER (p_amount > 0), 0) AS debit_amount,
       coalesce(sum(p_amount) FILTER (p_amount < 0), 0) AS credit_amount,
       count(DISTINCT ru) AS unit_count, count(DISTINCT nullif(t1, 'S9999')) AS partner_count
FROM $enriched_ledger
GROUP BY ALL
