-- with: exports
SELECT * FROM export_rows
