day_measures AS (
  SELECT account, date,
    count(trade_id) AS trades_count,
    count(DISTINCT coin) AS unique_coins,
    COALESCE(CAST(sum(CAST(abs(size_usd) AS DECIMAL(38,18))) AS DOUBLE), 0) AS total_volume_usd,
    CAST(sum(CAST(abs(size_usd) AS DECIMAL(38,18))) AS DOUBLE) / count(size_usd) AS avg_trade_size_usd,
    COALESCE(CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE), 0) AS realized_pnl,
    CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) / count(closed_pnl) AS mean_trade_pnl,
    COALESCE(CAST(sum(CAST(fee AS DECIMAL(38,18))) AS DOUBLE), 0) AS total_fees,
    CAST(sum(CAST(leverage_proxy AS DECIMAL(38,18))) AS DOUBLE) / count(leverage_proxy) AS mean_leverage_proxy,
    max(leverage_proxy) AS max_leverage_proxy,
    avg(CASE WHEN win THEN 1.0 ELSE 0.0 END) AS win_rate,
    avg(value) AS fear_greed_value,
    count(*) FILTER (WHERE upper(side) = 'BUY') AS buy_count,
    max(leverage_group) AS leverage_bucket,
    max(freq_group) AS frequency_bucket,
    max(consistency_group) AS consistency_bucket
  FROM enriched GROUP BY account, date
),
day_regime AS (
  SELECT account, date, classification AS market_regime FROM (
    SELECT account, date, classification,
      row_number() OVER (PARTITION BY account, date ORDER BY count(*) DESC, classification ASC) AS rn
    FROM enriched GROUP BY account, date, classification
  ) WHERE rn = 1
),
day_next AS (
  SELECT m.*, r.market_regime,
    m.trades_count - m.buy_count AS sell_count,
    CASE WHEN m.trades_count = 0 THEN 0.0 ELSE m.buy_count / m.trades_count END AS buy_ratio,
    lead(m.realized_pnl) OVER (PARTITION BY m.account ORDER BY m.date) AS next_day_realized_pnl,
    lead(m.trades_count) OVER (PARTITION BY m.account ORDER BY m.date) AS next_day_trades
  FROM day_measures m JOIN day_regime r USING (account, date)
),
day_thresholds AS (
  SELECT quantile_cont(next_day_realized_pnl, 0.33) AS bucket_low_threshold,
         quantile_cont(next_day_realized_pnl, 0.67) AS bucket_high_threshold
  FROM day_next
),
daily AS (
  SELECT n.account, n.date, n.trades_count, n.unique_coins, n.total_volume_usd, n.avg_trade_size_usd,
    n.realized_pnl, n.mean_trade_pnl, n.total_fees, n.mean_leverage_proxy, n.max_leverage_proxy, n.win_rate,
    n.fear_greed_value, n.buy_count, n.sell_count, n.buy_ratio, n.market_regime, n.leverage_bucket,
    n.frequency_bucket, n.consistency_bucket, n.next_day_realized_pnl, n.next_day_trades,
    CASE WHEN n.next_day_realized_pnl IS NULL THEN NULL
         WHEN n.next_day_realized_pnl <= t.bucket_low_threshold THEN 'Loss'
         WHEN n.next_day_realized_pnl <= t.bucket_high_threshold THEN 'Neutral'
         ELSE 'Profit' END AS profitability_bucket,
    t.bucket_low_threshold, t.bucket_high_threshold
  FROM day_next n CROSS JOIN day_thresholds t
),
labelled AS (
  SELECT * FROM daily WHERE profitability_bucket IS NOT NULL
)
