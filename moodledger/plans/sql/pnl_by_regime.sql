-- with: enriched
SELECT classification, avg(closed_pnl) AS mean_pnl,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS total_pnl, count(closed_pnl) AS fills
FROM kept GROUP BY classification
