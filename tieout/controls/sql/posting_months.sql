SELECT source_file,
       coalesce(list_sort(list(DISTINCT month(pe)) FILTER (reason IS NULL)), []) AS month_list,
       max(least(month(pe), $last_month)) FILTER (reason IS NULL) AS last_needed,
       count(*) FILTER (reason IS NULL AND year(pe) <> $year) AS other_year_lines
FROM $parsed_lines
GROUP BY source_file
