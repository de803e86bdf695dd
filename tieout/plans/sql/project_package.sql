SELECT file_month, d_ca, d_dp, d_pe, d_ru AS ru, d_ac AS ac, d_fl AS fl, d_au AS au, d_t1 AS t1, p_amount
FROM package_lines
