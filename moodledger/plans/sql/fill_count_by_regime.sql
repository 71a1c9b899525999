-- with: enriched
SELECT classification, count(*) AS fills FROM kept GROUP BY classification
