WITH entries AS (
    SELECT *, [scope_name, conso_method, conso_pct, own_pct, fin_pct, d_cu] AS state
    FROM $dedupe_scope
    WHERE file_month BETWEEN 1 AND 12
), marked AS (
    SELECT *, CASE WHEN lag(file_month) OVER months IS NULL THEN 'entry'
                   WHEN lag(file_month) OVER months < file_month - 1 THEN 'return'
                   WHEN lag(state) OVER months IS DISTINCT FROM state THEN 'change' END AS event
    FROM entries
    WINDOW months AS (PARTITION BY unit_code ORDER BY file_month)
)
SELECT unit_code, min(file_month) AS from_month, max(file_month) AS to_month,
       scope_name, conso_method, conso_pct, own_pct, fin_pct, d_cu, max(event) AS begins_with
FROM (SELECT *, count(event) OVER (PARTITION BY unit_code ORDER BY file_month) AS run FROM marked)
GROUP BY unit_code, run, scope_name, conso_method, conso_pct, own_pct, fin_pct, d_cu
