parsed AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(timestamp_ist, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})') THEN
        try_strptime(
          regexp_extract(timestamp_ist, '^(\d{1,2})-(\d{1,2})-(\d{4})', 3) || '-' ||
          lpad(regexp_extract(timestamp_ist, '^(\d{1,2})-(\d{1,2})', 2), 2, '0') || '-' ||
          lpad(regexp_extract(timestamp_ist, '^(\d{1,2})', 1), 2, '0') || ' ' ||
          lpad(regexp_extract(timestamp_ist, ' (\d{1,2}):', 1), 2, '0') || ':' ||
          regexp_extract(timestamp_ist, ':(\d{2})$', 1) || ':00',
          '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(timestamp_ist, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?') THEN
        try_strptime(CASE WHEN length(timestamp_ist) = 16 THEN timestamp_ist || ':00' ELSE timestamp_ist END,
          '%Y-%m-%d %H:%M:%S') END
    ) AS trade_ts
  FROM fills
),
timed AS (
  SELECT *, CAST(trade_ts AS DATE) AS date FROM parsed
),
joined AS (
  SELECT t.*, g.sentiment_epoch, g.value, g.classification
  FROM timed t LEFT JOIN fear_greed g ON t.date = g.date
),
kept AS (
  SELECT *,
    closed_pnl > 0 AS win,
    CASE WHEN start_position + 1 = 0 THEN NULL ELSE size_usd / (start_position + 1) END AS leverage_proxy
  FROM joined
  WHERE account IS NOT NULL AND coin IS NOT NULL AND isfinite(execution_price) AND isfinite(size_tokens)
    AND isfinite(size_usd) AND side IS NOT NULL AND timestamp_ist IS NOT NULL AND direction IS NOT NULL
    AND isfinite(start_position) AND crossed IS NOT NULL AND order_id IS NOT NULL AND isfinite(closed_pnl)
    AND isfinite(fee) AND tx_hash IS NOT NULL AND trade_id IS NOT NULL AND isfinite(trade_epoch)
    AND received_at IS NOT NULL AND trade_ts IS NOT NULL AND date IS NOT NULL AND sentiment_epoch IS NOT NULL
    AND value IS NOT NULL AND classification IS NOT NULL
),
acct_stats AS (
  SELECT account, count(*) AS fills,
    CAST(sum(CAST(leverage_proxy AS DECIMAL(38,18))) AS DOUBLE) / count(leverage_proxy) AS mean_leverage_proxy,
    stddev_samp(closed_pnl) AS pnl_std
  FROM kept GROUP BY account
),
acct_medians AS (
  SELECT quantile_cont(mean_leverage_proxy, 0.5) AS leverage_median,
         quantile_cont(CAST(fills AS DOUBLE), 0.5) AS fills_median,
         quantile_cont(pnl_std, 0.5) AS std_median
  FROM acct_stats
),
segments AS (
  SELECT s.account, s.fills, s.mean_leverage_proxy, s.pnl_std,
    m.leverage_median, m.fills_median, m.std_median,
    CASE WHEN s.mean_leverage_proxy > m.leverage_median THEN 'High Leverage' ELSE 'Low Leverage' END AS leverage_group,
    CASE WHEN s.fills > m.fills_median THEN 'Frequent' ELSE 'Infrequent' END AS freq_group,
    CASE WHEN s.pnl_std < m.std_median THEN 'Consistent' ELSE 'Inconsistent' END AS consistency_group
  FROM acct_stats s CROSS JOIN acct_medians m
),
enriched AS (
  SELECT k.*, s.leverage_group, s.freq_group, s.consistency_group
  FROM kept k JOIN segments s USING (account)
)
