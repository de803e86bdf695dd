WITH balances AS (
    SELECT ru, ac, m, list_transform(
               [coalesce(sum(p_amount) FILTER (if(m = 0, file_month = 1 AND fl = 'F00', file_month = m)), 0)],
               lambda x: CAST(if(abs(x) % 0.02 = 0.005, x - x % 0.01, round(x, 2)) AS DECIMAL(24, 2)))[1] AS balance
    FROM $normalize_package, range(13) months(m)
    WHERE ac LIKE 'A%' OR ac LIKE 'P%'
    GROUP BY ru, ac, m
), months AS (
    SELECT b.ru, b.ac, make_date($year, b.m, 1) AS pe, b.balance, a.balance AS previous
    FROM balances a
    JOIN balances b ON (a.ru, a.ac, a.m + 1) = (b.ru, b.ac, b.m)
), translated AS (
    SELECT *, list_transform([previous * opening_rate, (balance - previous) * average_rate, balance * closing_rate],
               lambda x: CAST(if(abs(x) % 0.02 = 0.005, x - x % 0.01, round(x, 2)) AS DECIMAL(38, 6))) AS euros
    FROM months
    LEFT JOIN $unit_rates USING (ru, pe)
)
SELECT ru, ac, pe, currency, CAST(balance AS DECIMAL(38, 6)) AS local_balance,
       euros[1] AS opening, euros[2] AS movement,
       euros[3] - euros[1] - euros[2] AS exchange_effect, euros[3] AS closing,
       coalesce(sum(exchange_effect) OVER (PARTITION BY ru, ac ORDER BY pe), 0) AS reserve
FROM translated
