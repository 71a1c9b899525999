-- with: enriched
SELECT classification, count(*) AS fills,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS gross_pnl,
  CAST(sum(CAST(fee AS DECIMAL(38,18))) AS DOUBLE) AS fees,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18)) - CAST(fee AS DECIMAL(38,18))) AS DOUBLE) AS net_pnl,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18)) - CAST(fee AS DECIMAL(38,18))) AS DOUBLE) / count(*) AS mean_net_pnl
FROM kept GROUP BY classification
