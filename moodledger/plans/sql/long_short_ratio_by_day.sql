-- with: enriched
SELECT date, buy_fills, sell_fills, buy_fills / (sell_fills + 1) AS long_short_ratio FROM (
  SELECT date, count(*) FILTER (WHERE side = 'BUY') AS buy_fills, count(*) FILTER (WHERE side = 'SELL') AS sell_fills
  FROM kept GROUP BY date
)
