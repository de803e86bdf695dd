WITH series AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM $result_series
), centered AS (
    SELECT *, list_sort(list(amount) OVER (PARTITION BY ru, ac)) AS amounts,
           CAST((amounts[5] + amounts[6]) * 0.5 AS DECIMAL(38, 6)) AS median_amount
    FROM series
), spread AS (
    SELECT *, list_sort(list(abs(amount - median_amount)) OVER (PARTITION BY ru, ac)) AS distances,
           CAST((distances[5] + distances[6]) * 0.5 AS DECIMAL(38, 6)) AS median_deviation
    FROM centered
)
SELECT ru, ac, make_date($year, m, 1) AS pe, amount, median_amount, median_deviation
FROM spread
WHERE median_deviation > 0 AND abs(amount - median_amount) > 10 * median_deviation
