-- with: enriched
SELECT date, value, classification, fills, accounts, buy_fills, sell_fills,
  buy_fills / (sell_fills + 1) AS long_short_ratio, total_pnl FROM (
  SELECT date, value, classification, count(*) AS fills, count(DISTINCT account) AS accounts,
    count(*) FILTER (WHERE side = 'BUY') AS buy_fills, count(*) FILTER (WHERE side = 'SELL') AS sell_fills,
    CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS total_pnl
  FROM kept GROUP BY date, value, classification
)
