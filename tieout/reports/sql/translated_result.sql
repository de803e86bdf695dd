WITH exact AS (
    SELECT scope_code, ac, pe, count(*) - count(average_rate + closing_rate) AS untranslated_rows,
           [coalesce(sum(CAST(p_amount AS DECIMAL(25, 2)) * average_rate) FILTER (closing_rate > 0), 0),
            coalesce(sum(CAST(p_amount AS DECIMAL(25, 2)) * closing_rate) FILTER (average_rate > 0), 0)] AS sums
    FROM $monthly_package
    LEFT JOIN $unit_rates USING (ru, pe)
    WHERE ac LIKE 'R%'
    GROUP BY ALL
), rounded AS (
    SELECT *, list_transform(sums, lambda x:
               CAST(if(abs(x) % 0.02 = 0.005, x - x % 0.01, round(x, 2)) AS DECIMAL(38, 6))) AS cents
    FROM exact
)
SELECT scope_code, ac, pe, cents[1] AS at_average, cents[2] AS at_closing, cents[2] - cents[1] AS rate_difference,
       sum(cents[1]) OVER (PARTITION BY scope_code, ac ORDER BY pe) AS ytd_at_average, untranslated_rows
FROM rounded
