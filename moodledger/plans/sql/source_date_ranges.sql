-- with: enriched
SELECT 'fills' AS source, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days
FROM timed WHERE date IS NOT NULL
UNION ALL
SELECT 'fear_greed', min(date), max(date), count(DISTINCT date) FROM fear_greed WHERE date IS NOT NULL
