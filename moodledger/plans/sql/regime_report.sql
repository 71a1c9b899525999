-- with: enriched
SELECT classification, count(*) AS fills, count(DISTINCT date) AS days,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS total_pnl, avg(closed_pnl) AS mean_pnl,
  avg(CASE WHEN closed_pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate,
  avg(closed_pnl) FILTER (WHERE closed_pnl < 0) AS mean_loss,
  min(closed_pnl) FILTER (WHERE closed_pnl < 0) AS worst_loss,
  avg(size_usd) AS avg_size_usd,
  count(*) FILTER (WHERE side = 'BUY') AS buy_fills, count(*) FILTER (WHERE side = 'SELL') AS sell_fills
FROM kept GROUP BY classification
