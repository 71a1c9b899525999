export_heads AS (
  SELECT file_name, line AS header_line,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS header_fields
  FROM fill_exports WHERE line_no = 1
),
export_data AS (
  SELECT l.file_name, l.line_no, l.line, h.header_line, h.header_fields,
    list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM fill_exports l LEFT JOIN export_heads h USING (file_name)
  WHERE l.line_no > 1
),
export_status AS (
  SELECT *,
    CASE
      WHEN line = '' OR line = header_line THEN 'skip'
      WHEN header_fields IS NULL
        OR NOT list_contains(header_fields, 'Account') OR NOT list_contains(header_fields, 'Coin')
        OR NOT list_contains(header_fields, 'Execution Price') OR NOT list_contains(header_fields, 'Size Tokens')
        OR NOT list_contains(header_fields, 'Size USD') OR NOT list_contains(header_fields, 'Side')
        OR NOT list_contains(header_fields, 'Timestamp IST') OR NOT list_contains(header_fields, 'Start Position')
        OR NOT list_contains(header_fields, 'Direction') OR NOT list_contains(header_fields, 'Closed PnL')
        OR NOT list_contains(header_fields, 'Transaction Hash') OR NOT list_contains(header_fields, 'Order ID')
        OR NOT list_contains(header_fields, 'Crossed') OR NOT list_contains(header_fields, 'Fee')
        OR NOT list_contains(header_fields, 'Trade ID') OR NOT list_contains(header_fields, 'Timestamp') THEN 'missing_columns'
      WHEN NOT regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
        OR len(fields) <> len(header_fields) THEN 'malformed'
      ELSE 'ok' END AS status
  FROM export_data
),
export_text AS (
  SELECT file_name, line_no,
    fields[list_position(header_fields, 'Account')] AS t_account,
    fields[list_position(header_fields, 'Coin')] AS t_coin,
    fields[list_position(header_fields, 'Execution Price')] AS t_execution_price,
    fields[list_position(header_fields, 'Size Tokens')] AS t_size_tokens,
    fields[list_position(header_fields, 'Size USD')] AS t_size_usd,
    fields[list_position(header_fields, 'Side')] AS t_side,
    fields[list_position(header_fields, 'Timestamp IST')] AS t_timestamp_ist,
    fields[list_position(header_fields, 'Start Position')] AS t_start_position,
    fields[list_position(header_fields, 'Direction')] AS t_direction,
    fields[list_position(header_fields, 'Closed PnL')] AS t_closed_pnl,
    fields[list_position(header_fields, 'Transaction Hash')] AS t_tx_hash,
    fields[list_position(header_fields, 'Order ID')] AS t_order_id,
    fields[list_position(header_fields, 'Crossed')] AS t_crossed,
    fields[list_position(header_fields, 'Fee')] AS t_fee,
    fields[list_position(header_fields, 'Trade ID')] AS t_trade_id,
    fields[list_position(header_fields, 'Timestamp')] AS t_trade_epoch
  FROM export_status WHERE status = 'ok'
),
export_rows AS (
  SELECT file_name, line_no,
    nullif(t_account, '') AS account,
    nullif(t_coin, '') AS coin,
    CASE WHEN regexp_full_match(trim(t_execution_price), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_execution_price) AS DOUBLE)) THEN TRY_CAST(trim(t_execution_price) AS DOUBLE) END AS execution_price,
    CASE WHEN regexp_full_match(trim(t_size_tokens), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_size_tokens) AS DOUBLE)) THEN TRY_CAST(trim(t_size_tokens) AS DOUBLE) END AS size_tokens,
    CASE WHEN regexp_full_match(trim(t_size_usd), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_size_usd) AS DOUBLE)) THEN TRY_CAST(trim(t_size_usd) AS DOUBLE) END AS size_usd,
    nullif(t_side, '') AS side,
    nullif(t_timestamp_ist, '') AS timestamp_ist,
    nullif(t_direction, '') AS direction,
    CASE WHEN regexp_full_match(trim(t_start_position), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_start_position) AS DOUBLE)) THEN TRY_CAST(trim(t_start_position) AS DOUBLE) END AS start_position,
    CASE WHEN lower(t_crossed) = 'true' THEN TRUE WHEN lower(t_crossed) = 'false' THEN FALSE END AS crossed,
    CASE WHEN regexp_full_match(trim(t_order_id), '[+-]?\d+') THEN TRY_CAST(trim(t_order_id) AS BIGINT)
         WHEN regexp_full_match(trim(t_order_id), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND TRY_CAST(trim(t_order_id) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(t_order_id) AS DECIMAL(38,6)))
              THEN TRY_CAST(TRY_CAST(trim(t_order_id) AS DECIMAL(38,6)) AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(trim(t_closed_pnl), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_closed_pnl) AS DOUBLE)) THEN TRY_CAST(trim(t_closed_pnl) AS DOUBLE) END AS closed_pnl,
    CASE WHEN regexp_full_match(trim(t_fee), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_fee) AS DOUBLE)) THEN TRY_CAST(trim(t_fee) AS DOUBLE) END AS fee,
    nullif(t_tx_hash, '') AS tx_hash,
    CASE WHEN regexp_full_match(trim(t_trade_id), '[+-]?\d+') THEN TRY_CAST(trim(t_trade_id) AS BIGINT)
         WHEN regexp_full_match(trim(t_trade_id), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              AND TRY_CAST(trim(t_trade_id) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(t_trade_id) AS DECIMAL(38,6)))
              THEN TRY_CAST(TRY_CAST(trim(t_trade_id) AS DECIMAL(38,6)) AS BIGINT) END AS trade_id,
    CASE WHEN regexp_full_match(trim(t_trade_epoch), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(t_trade_epoch) AS DOUBLE)) THEN TRY_CAST(trim(t_trade_epoch) AS DOUBLE) END AS trade_epoch
  FROM export_text
)
