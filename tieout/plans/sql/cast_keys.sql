WITH dated AS (
    SELECT *, CAST(try_strptime(d_pe, ['%Y-%m-%d', '%Y/%m/%d']) AS DATE) AS year_first,
           CAST(try_strptime(d_pe, '%d/%m/%Y') AS DATE) AS day_first
    FROM package_lines
)
SELECT * EXCLUDE (year_first, day_first) REPLACE (
    CASE WHEN d_pe SIMILAR TO '[0-9]{4}[-/][0-9]+[-/][0-9]+' AND year(year_first) >= 1900 THEN year_first
         WHEN d_pe SIMILAR TO '[0-9]+/[0-9]+/[0-9]{4}' AND year(day_first) >= 1900 THEN day_first END AS d_pe)
FROM dated
