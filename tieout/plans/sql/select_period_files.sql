WITH files AS (
    SELECT 'package' AS kind, file_path FROM package_files
    UNION ALL
    SELECT 'scope', file_path FROM scope_workbooks
), dated AS (
    SELECT kind, file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           try_cast(regexp_extract(string_split(file_path, '/')[-1], ' 0?(1[0-2]|[1-9])M', 1) AS INT) AS file_month
    FROM files
    WHERE file_month IS NOT NULL
), expected AS (
    SELECT *, unnest(range(1, 13)) AS file_month
    FROM (SELECT DISTINCT folder, unnest(['package', 'scope']) AS kind FROM dated)
)
SELECT folder, kind, file_month, count(dated.file_path) AS file_count, min(dated.file_path) AS file_path,
       CASE file_count WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicate' END AS status
FROM expected
LEFT JOIN dated USING (folder, kind, file_month)
GROUP BY folder, kind, file_month
