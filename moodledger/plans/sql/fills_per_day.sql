-- with: enriched
SELECT date, count(*) AS fills FROM kept GROUP BY date
