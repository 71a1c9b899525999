-- with: enriched
SELECT account, coin,
  CASE WHEN isfinite(execution_price) THEN execution_price END AS execution_price,
  CASE WHEN isfinite(size_tokens) THEN size_tokens END AS size_tokens,
  CASE WHEN isfinite(size_usd) THEN size_usd END AS size_usd,
  upper(side) AS side, timestamp_ist, direction,
  CASE WHEN isfinite(start_position) THEN start_position END AS start_position,
  crossed, order_id,
  CASE WHEN isfinite(closed_pnl) THEN closed_pnl END AS closed_pnl,
  CASE WHEN isfinite(fee) THEN fee END AS fee,
  tx_hash, trade_id,
  CASE WHEN isfinite(trade_epoch) THEN trade_epoch END AS trade_epoch,
  received_at, trade_ts, date
FROM timed
WHERE account IS NOT NULL AND trade_ts IS NOT NULL
