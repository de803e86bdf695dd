WITH parsed AS (
    SELECT p.scope_code, pe, CAST(p_amount AS DECIMAL(24, 2)) AS amount, conso_method, conso_pct,
           list_transform([conso_pct, fin_pct], lambda pct:
               CASE WHEN pct SIMILAR TO '[0-9]+(\.[0-9]+)?%?' AND try_cast(rtrim(pct, '%') AS DECIMAL(13, 10)) <= 100
               THEN CAST(try_cast(rtrim(pct, '%') AS DECIMAL(13, 10)) * 0.01 AS DECIMAL(13, 12)) END) AS shares
    FROM $monthly_package p
    LEFT JOIN $dedupe_scope ON file_month = month(pe) AND unit_code = ru
    WHERE ac LIKE 'R%'
), divided AS (
    SELECT scope_code, pe, amount, CASE conso_method
               WHEN 'Full' THEN [amount * if(conso_pct IS NULL, 1.0, shares[1]), 0, amount * shares[2]]
               WHEN 'Proportional' THEN [amount * shares[1], 0, amount * shares[2]]
               WHEN 'Equity' THEN [0, amount * shares[2], amount * shares[2]]
               WHEN 'Not consolidated' THEN [0, 0, 0] END AS parts,
           coalesce(list_count(parts) = 3, false) AS is_rated
    FROM parsed
), sums AS (
    SELECT scope_code, pe, CAST(sum(amount) AS DECIMAL(38, 6)) AS reported,
           CAST(coalesce(sum(parts[1]) FILTER (is_rated), 0) AS DECIMAL(38, 6)) AS consolidated_units,
           CAST(coalesce(sum(parts[2]) FILTER (is_rated), 0) AS DECIMAL(38, 6)) AS at_equity,
           CAST(coalesce(sum(parts[3]) FILTER (is_rated), 0) AS DECIMAL(38, 6)) AS owners,
           CAST(coalesce(sum(amount) FILTER (NOT is_rated), 0) AS DECIMAL(38, 6)) AS unrated
    FROM divided
    GROUP BY ALL
)
SELECT * EXCLUDE unrated, consolidated_units + at_equity - owners AS minorities,
       reported - unrated - consolidated_units - at_equity AS outside, unrated
FROM sums
