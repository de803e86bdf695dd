WITH lines AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_on FROM $parsed_lines
)
SELECT received_on, count(*) AS line_count, count(DISTINCT source_file) AS file_count, count(reason) AS rejected_lines,
       count(*) FILTER (reason IS NULL AND received_on - last_day(pe) > 20) AS late_lines,
       coalesce(sum(try_cast(replace(amount_local, ',', '') AS DECIMAL(24, 6))) FILTER (reason IS NULL), 0) AS amount
FROM lines
GROUP BY ALL
