-- with: exports
SELECT file_name, line_no, line, status AS reason FROM export_status WHERE status IN ('missing_columns', 'malformed')
