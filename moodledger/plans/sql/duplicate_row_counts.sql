SELECT 'fills' AS table_name, (SELECT count(*) FROM fills) AS row_count,
  (SELECT count(*) FROM fills) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fills)) AS duplicate_rows
UNION ALL
SELECT 'fear_greed', (SELECT count(*) FROM fear_greed),
  (SELECT count(*) FROM fear_greed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fear_greed))
UNION ALL
SELECT 'fill_exports', (SELECT count(*) FROM fill_exports),
  (SELECT count(*) FROM fill_exports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fill_exports))
