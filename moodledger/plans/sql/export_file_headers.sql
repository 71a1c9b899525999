-- with: exports
SELECT file_name, CAST(position AS INTEGER) AS position,
  CASE WHEN seen = 0 THEN name ELSE name || '_' || CAST(seen AS VARCHAR) END AS header,
  CASE WHEN seen = 0 THEN CASE name
    WHEN 'Account' THEN 'account' WHEN 'Coin' THEN 'coin' WHEN 'Execution Price' THEN 'execution_price'
    WHEN 'Size Tokens' THEN 'size_tokens' WHEN 'Size USD' THEN 'size_usd' WHEN 'Side' THEN 'side'
    WHEN 'Timestamp IST' THEN 'timestamp_ist' WHEN 'Start Position' THEN 'start_position'
    WHEN 'Direction' THEN 'direction' WHEN 'Closed PnL' THEN 'closed_pnl' WHEN 'Transaction Hash' THEN 'tx_hash'
    WHEN 'Order ID' THEN 'order_id' WHEN 'Crossed' THEN 'crossed' WHEN 'Fee' THEN 'fee'
    WHEN 'Trade ID' THEN 'trade_id' WHEN 'Timestamp' THEN 'trade_epoch' END END AS column_name
FROM (
  SELECT file_name, position, name, row_number() OVER (PARTITION BY file_name, name ORDER BY position) - 1 AS seen
  FROM (
    SELECT file_name, generate_subscripts(header_fields, 1) AS position, unnest(header_fields) AS name FROM export_heads
  )
)
