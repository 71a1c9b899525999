-- with: enriched
SELECT classification, avg(closed_pnl) AS mean_loss, min(closed_pnl) AS worst_loss
FROM kept WHERE closed_pnl < 0 GROUP BY classification
