WITH balances AS (
    SELECT ru, ac, t1, m, sum(difference) AS balance
    FROM (SELECT *, unnest(range(month(pe), 13)) AS m FROM $monthly_differences WHERE ac LIKE 'R%' AND year(pe) = $year)
    GROUP BY ALL
), marked AS (
    SELECT *, min(m) FILTER (abs(balance) < 1) OVER (PARTITION BY ru, ac, t1 ORDER BY m DESC) AS cleared_month
    FROM balances
)
SELECT ru, ac, t1, min(m) AS from_month, count(*) AS months_open, cleared_month,
       max(abs(balance)) AS peak_amount, last(balance ORDER BY m) AS last_amount
FROM marked
WHERE abs(balance) >= 1
GROUP BY ALL
