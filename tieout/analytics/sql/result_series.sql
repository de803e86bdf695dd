-- Each unit's result accounts from March to December, with a null amount in months without movements.
WITH sums AS (
    SELECT ru, ac, month(pe) AS m, sum(p_amount) AS amount
    FROM $monthly_package
    WHERE ac LIKE 'R%' AND m >= 3
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT ru, ac, unnest(range(3, 13)) AS m FROM sums)
LEFT JOIN sums USING (ru, ac, m)
