WITH ytd AS (
    SELECT ru, left(ac, 1) AS account_class, file_month, sum(p_amount) AS amount FROM $normalize_package GROUP BY ALL
), grid AS (
    SELECT ru, account_class, g.file_month, coalesce(amount, 0) AS amount, coalesce(s.scope_code, 'OTHER') AS scope
    FROM (SELECT DISTINCT ru, account_class, unnest(range(1, 13)) AS file_month FROM ytd) g
    LEFT JOIN ytd USING (ru, account_class, file_month)
    LEFT JOIN $dedupe_scope s ON s.unit_code = g.ru AND s.file_month = g.file_month
), steps AS (
    SELECT b.account_class, b.file_month, a.amount AS was, b.amount AS now, a.scope AS from_scope, b.scope AS to_scope,
           unnest(list_distinct([a.scope, b.scope])) AS scope_code
    FROM grid a
    JOIN grid b ON b.ru = a.ru AND b.account_class = a.account_class AND b.file_month = a.file_month + 1
)
SELECT scope_code, account_class, file_month,
       coalesce(sum(was) FILTER (from_scope = scope_code), 0) AS opening,
       coalesce(sum(was) FILTER (to_scope = scope_code AND from_scope <> scope_code), 0) AS moved_in,
       coalesce(sum(was) FILTER (from_scope = scope_code AND to_scope <> scope_code), 0) AS moved_out,
       coalesce(sum(now - was) FILTER (to_scope = scope_code), 0) AS activity,
       coalesce(sum(now) FILTER (to_scope = scope_code), 0) AS closing
FROM steps
GROUP BY ALL
