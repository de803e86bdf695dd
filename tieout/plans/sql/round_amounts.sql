-- round() takes ties away from zero, so a tie next to an even cent is cut instead.
SELECT * REPLACE (
    CAST(CASE WHEN abs(p_amount) % 0.02 = 0.005 THEN trunc(p_amount, 2) ELSE round(p_amount, 2) END
         AS DECIMAL(38, 6)) AS p_amount)
FROM $ytd_to_monthly
