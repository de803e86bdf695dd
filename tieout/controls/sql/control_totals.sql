SELECT pe, coalesce(exact.amount, 0) AS total_unrounded, coalesce(published.amount, 0) AS total_rounded,
       total_rounded - total_unrounded AS rounding_gap, coalesce(published.n, 0) AS row_count
FROM (SELECT make_date($year, range, 1) AS pe FROM range(1, $last_month + 1))
LEFT JOIN (SELECT pe, sum(p_amount) AS amount FROM $ytd_to_monthly GROUP BY pe) exact USING (pe)
LEFT JOIN (SELECT pe, sum(p_amount) AS amount, count(*) AS n FROM $monthly_package GROUP BY pe) published USING (pe)
