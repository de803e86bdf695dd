SELECT ru, CAST(date_trunc('month', pe) AS DATE) AS pe, count(*) AS line_count,
       count(*) - count(entered_on) AS undated_lines, count(*) FILTER (delay > 5) AS late_lines,
       coalesce(sum(p_amount) FILTER (delay > 5), 0) AS late_amount, max(delay) FILTER (delay > 5) AS max_delay
FROM (SELECT *, entered_on - last_day(pe) AS delay FROM $postings)
WHERE ru IS NOT NULL
GROUP BY ALL
