SELECT * FROM $reportable_rows WHERE t1 IS NOT NULL
UNION ALL
SELECT * FROM $third_party_residual
