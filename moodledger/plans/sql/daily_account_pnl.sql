-- with: enriched
SELECT account, date, CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS daily_pnl
FROM kept GROUP BY account, date
