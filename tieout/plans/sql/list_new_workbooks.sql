SELECT min(file_path) AS file_path, left(file_path, -4) || 'csv' AS staged_path
FROM ledger_workbooks
WHERE staged_path NOT IN (SELECT file_path FROM staged_files)
GROUP BY staged_path
