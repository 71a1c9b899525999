-- with: enriched
SELECT account, avg(size_usd) AS avg_size_usd FROM kept GROUP BY account
