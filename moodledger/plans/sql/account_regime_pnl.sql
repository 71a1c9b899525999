-- with: enriched
SELECT account, classification, count(*) AS fills,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS total_pnl, avg(closed_pnl) AS mean_pnl,
  avg(CASE WHEN closed_pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM kept GROUP BY account, classification
