-- with: exports
SELECT account, coin, execution_price, size_tokens, size_usd, side, timestamp_ist, direction, start_position,
  crossed, order_id, closed_pnl, fee, tx_hash, trade_id, trade_epoch, received_at, CAST(NULL AS VARCHAR) AS source_file
FROM fills WHERE trade_id IS NULL OR trade_id NOT IN (SELECT trade_id FROM export_rows WHERE trade_id IS NOT NULL)
UNION ALL
SELECT account, coin, execution_price, size_tokens, size_usd, side, timestamp_ist, direction, start_position,
  crossed, order_id, closed_pnl, fee, tx_hash, trade_id, trade_epoch, CAST(NULL AS TIMESTAMP) AS received_at, file_name AS source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM export_rows WHERE trade_id IS NOT NULL
) WHERE rn = 1
