-- Shares are computed in whole millionths, so that the division is exact.
WITH centers AS (
    SELECT ru, ac, pe, coalesce(profit_center, 'UNASSIGNED') AS center,
           sum(p_amount) AS posted, sum(abs(p_amount)) AS gross
    FROM $ledger_by_month
    GROUP BY ALL
), weighed AS (
    SELECT ru, ac, pe, coalesce(center, 'UNASSIGNED') AS profit_center, coalesce(posted, 0) AS ledger_amount,
           coalesce(reported, 0) - coalesce(sum(posted) OVER (PARTITION BY ru, ac, pe), 0) AS d,
           CAST(coalesce(gross, 0) * 1000000 AS HUGEINT) AS weight
    FROM centers
    FULL JOIN (SELECT ru, ac, pe, sum(p_amount) AS reported FROM $monthly_package GROUP BY ALL) USING (ru, ac, pe)
    WHERE ac LIKE 'R%'
), shared AS (
    SELECT *,
           CAST(d * 1000000 AS HUGEINT) * weight // nullif(sum(weight) OVER (PARTITION BY ru, ac, pe), 0) AS millionths,
           CAST(coalesce(millionths // 10000, 0) AS DECIMAL(30, 0)) * 0.01 AS share
    FROM weighed
)
SELECT ru, ac, pe, profit_center, ledger_amount,
       share + CASE WHEN row_number() OVER (PARTITION BY ru, ac, pe ORDER BY weight DESC, profit_center) = 1
                    THEN d - sum(share) OVER (PARTITION BY ru, ac, pe) ELSE 0 END AS allocated,
       ledger_amount + allocated AS reported_amount
FROM shared
