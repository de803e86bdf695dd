SELECT file_month, ru, ac, fl, au, t1, p_amount
FROM $split_by_partner
WHERE p_amount IS DISTINCT FROM 0
