-- with: enriched
SELECT CAST(row_number() OVER (ORDER BY trade_ts DESC, trade_epoch DESC, trade_id DESC, account ASC) AS INTEGER) AS rank,
  account, trade_id, trade_ts, coin, side, size_usd, closed_pnl, classification
FROM kept
ORDER BY trade_ts DESC, trade_epoch DESC, trade_id DESC, account ASC
LIMIT 5
