-- with: enriched
SELECT account, coin, execution_price, size_tokens, size_usd, side, timestamp_ist, direction, start_position,
  crossed, order_id, closed_pnl, fee, tx_hash, trade_id, trade_epoch, received_at, trade_ts, date,
  sentiment_epoch, value, classification, win, leverage_proxy, leverage_group, freq_group, consistency_group
FROM enriched
