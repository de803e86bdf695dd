WITH rates AS (
    SELECT file_month, unit_code, a.scope_code AS alias_code,
           CASE WHEN conso_pct SIMILAR TO '[0-9]{1,3}(\.[0-9]{1,2})?%?'
                THEN try_cast(rtrim(conso_pct, '%') AS DECIMAL(5, 2)) * 0.01 END AS rate
    FROM $dedupe_scope
    LEFT JOIN scope_aliases a USING (scope_name)
), rated AS (
    SELECT p.scope_code, ac, pe, p_amount, coalesce(own.rate, 0) AS own_rate,
           CASE WHEN partner.alias_code = p.scope_code THEN coalesce(partner.rate, 0) ELSE 0 END AS partner_rate
    FROM $monthly_package p
    LEFT JOIN rates own ON own.file_month = month(pe) AND own.unit_code = ru
    LEFT JOIN rates partner ON partner.file_month = month(pe) AND partner.unit_code = t1
    WHERE ac LIKE 'R%'
)
SELECT scope_code, ac, pe, sum(p_amount) AS reported, CAST(sum(p_amount * own_rate) AS DECIMAL(38, 6)) AS weighted,
       CAST(sum(p_amount * least(own_rate, partner_rate)) AS DECIMAL(38, 6)) AS eliminated,
       weighted - eliminated AS consolidated
FROM rated
GROUP BY scope_code, ac, pe
