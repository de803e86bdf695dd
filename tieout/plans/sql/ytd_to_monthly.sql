WITH ytd AS (
    SELECT ru, ac, fl, au, t1, coalesce(s.scope_code, 'OTHER') AS scope_code, n.file_month AS m,
           sum(CASE WHEN $year = 2020 AND n.file_month = 1 THEN 0 ELSE p_amount END) AS amount
    FROM $split_by_partner n
    LEFT JOIN $alias_scope s ON s.file_month = n.file_month AND s.unit_code = n.ru
    WHERE au IS NOT NULL
    GROUP BY ALL
)
SELECT ru, ac, fl, au, t1, scope_code,
       coalesce(this.amount, 0) - coalesce(previous.amount, 0) AS p_amount,
       make_date($year, m, 1) AS pe
FROM ytd this
FULL JOIN (SELECT * REPLACE (m + 1 AS m) FROM ytd) previous USING (ru, ac, fl, au, t1, scope_code, m)
WHERE m <= $last_month
