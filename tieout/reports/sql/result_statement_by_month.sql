SELECT scope_code, ru, ac,
       coalesce(sum(p_amount) FILTER (month(pe) = 1), 0) AS m01,
       coalesce(sum(p_amount) FILTER (month(pe) = 2), 0) AS m02,
       coalesce(sum(p_amount) FILTER (month(pe) = 3), 0) AS m03,
       coalesce(sum(p_amount) FILTER (month(pe) = 4), 0) AS m04,
       coalesce(sum(p_amount) FILTER (month(pe) = 5), 0) AS m05,
       coalesce(sum(p_amount) FILTER (month(pe) = 6), 0) AS m06,
       coalesce(sum(p_amount) FILTER (month(pe) = 7), 0) AS m07,
       coalesce(sum(p_amount) FILTER (month(pe) = 8), 0) AS m08,
       coalesce(sum(p_amount) FILTER (month(pe) = 9), 0) AS m09,
       coalesce(sum(p_amount) FILTER (month(pe) = 10), 0) AS m10,
       coalesce(sum(p_amount) FILTER (month(pe) = 11), 0) AS m11,
       coalesce(sum(p_amount) FILTER (month(pe) = 12), 0) AS m12,
       sum(p_amount) AS year_total
FROM $monthly_package
WHERE ac LIKE 'R%'
GROUP BY ALL
