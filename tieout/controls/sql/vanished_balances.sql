WITH present AS (
    SELECT ru, ac, fl, au, t1, file_month, coalesce(sum(p_amount), 0) AS amount
    FROM $normalize_package
    WHERE au IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT ru, ac, fl, au, t1, p.file_month + 1 AS gone_month, p.amount AS last_ytd,
           min(other.file_month) FILTER (other.file_month > p.file_month) AS return_month
    FROM present p
    JOIN present other USING (ru, ac, fl, au, t1)
    GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM present p WHERE p.ru = f.ru AND p.file_month = f.gone_month) AS whole_unit
FROM followed f
WHERE gone_month <= 12 AND return_month IS DISTINCT FROM gone_month
