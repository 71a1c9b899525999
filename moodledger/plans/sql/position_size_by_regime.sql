-- with: enriched
SELECT classification, avg(size_usd) AS avg_size_usd FROM kept GROUP BY classification
