-- Mean, slope and forecast are fractions of whole cents, and are rounded half to even in whole numbers.
WITH sums AS (
    SELECT ru, ac, count(amount) AS active_months, CAST(sum(amount) * 100 AS HUGEINT) AS y,
           CAST(sum(amount * (2 * m - 15)) * 100 AS HUGEINT) AS xy
    FROM $result_series
    GROUP BY ALL
), fitted AS (
    SELECT *, list_transform([[y, 10], [xy, 165], [3 * y + xy, 30]], lambda f: CAST(0.01 * CAST(
               sign(f[1]) * ((2 * abs(f[1]) + f[2] - 1 + abs(f[1]) // f[2] % 2) // (2 * f[2]))
           AS DECIMAL(30, 0)) AS DECIMAL(38, 6))) AS results
    FROM sums
)
SELECT ru, ac, active_months, results[1] AS mean_amount, results[2] AS slope, results[3] AS forecast
FROM fitted
