SELECT file_month, d_ca, d_dp, d_pe, ru, ac, fl, au, 'S9999' AS t1,
       coalesce(sum(p_amount) FILTER (t1 IS NULL), 0) - coalesce(sum(p_amount) FILTER (t1 IS NOT NULL), 0) AS p_amount
FROM $reportable_rows
WHERE d_ca IS NOT NULL AND d_dp IS NOT NULL AND d_pe IS NOT NULL AND au IS NOT NULL
GROUP BY ALL
