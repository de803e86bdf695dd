SELECT file_month, d_ru AS ru,
       coalesce(sum(p_amount) FILTER (d_fl = 'F99' AND d_ac LIKE 'A%'), 0) AS assets,
       coalesce(sum(p_amount) FILTER (d_fl = 'F99' AND d_ac LIKE 'P%'), 0) AS liabilities,
       coalesce(sum(p_amount) FILTER (d_fl = 'F99' AND d_ac LIKE 'R%'), 0) AS net_result,
       coalesce(sum(p_amount) FILTER (d_fl = 'F10' AND d_ac = 'P8800000'), 0) AS equity_result,
       abs(assets - liabilities) < 0.01 AS balanced,
       abs(net_result - equity_result) < 0.01 AS result_agrees
FROM $undetailed_rows
WHERE d_t1 IS NULL AND d_ru IS NOT NULL
GROUP BY file_month, d_ru
