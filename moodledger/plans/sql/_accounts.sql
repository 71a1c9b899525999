acct_features AS (
  SELECT account,
    count(DISTINCT date) AS active_days,
    COALESCE(avg(trades_count), 0) AS avg_daily_trades,
    COALESCE(avg(total_volume_usd), 0) AS avg_daily_volume,
    COALESCE(avg(realized_pnl), 0) AS avg_daily_pnl,
    COALESCE(stddev_samp(realized_pnl), 0) AS pnl_volatility,
    COALESCE(avg(win_rate), 0) AS avg_win_rate,
    COALESCE(avg(mean_leverage_proxy), 0) AS avg_leverage,
    COALESCE(avg(unique_coins), 0) AS avg_coin_diversity,
    COALESCE(avg(buy_ratio), 0) AS avg_buy_ratio,
    COALESCE(avg(fear_greed_value), 0) AS avg_fear_greed
  FROM labelled GROUP BY account
),
acct_scaled AS (
  SELECT account,
    CASE WHEN stddev_pop(active_days) OVER () = 0 THEN 0.0 ELSE (active_days - avg(active_days) OVER ()) / stddev_pop(active_days) OVER () END AS active_days,
    CASE WHEN stddev_pop(avg_daily_trades) OVER () = 0 THEN 0.0 ELSE (avg_daily_trades - avg(avg_daily_trades) OVER ()) / stddev_pop(avg_daily_trades) OVER () END AS avg_daily_trades,
    CASE WHEN stddev_pop(avg_daily_volume) OVER () = 0 THEN 0.0 ELSE (avg_daily_volume - avg(avg_daily_volume) OVER ()) / stddev_pop(avg_daily_volume) OVER () END AS avg_daily_volume,
    CASE WHEN stddev_pop(avg_daily_pnl) OVER () = 0 THEN 0.0 ELSE (avg_daily_pnl - avg(avg_daily_pnl) OVER ()) / stddev_pop(avg_daily_pnl) OVER () END AS avg_daily_pnl,
    CASE WHEN stddev_pop(pnl_volatility) OVER () = 0 THEN 0.0 ELSE (pnl_volatility - avg(pnl_volatility) OVER ()) / stddev_pop(pnl_volatility) OVER () END AS pnl_volatility,
    CASE WHEN stddev_pop(avg_win_rate) OVER () = 0 THEN 0.0 ELSE (avg_win_rate - avg(avg_win_rate) OVER ()) / stddev_pop(avg_win_rate) OVER () END AS avg_win_rate,
    CASE WHEN stddev_pop(avg_leverage) OVER () = 0 THEN 0.0 ELSE (avg_leverage - avg(avg_leverage) OVER ()) / stddev_pop(avg_leverage) OVER () END AS avg_leverage,
    CASE WHEN stddev_pop(avg_coin_diversity) OVER () = 0 THEN 0.0 ELSE (avg_coin_diversity - avg(avg_coin_diversity) OVER ()) / stddev_pop(avg_coin_diversity) OVER () END AS avg_coin_diversity,
    CASE WHEN stddev_pop(avg_buy_ratio) OVER () = 0 THEN 0.0 ELSE (avg_buy_ratio - avg(avg_buy_ratio) OVER ()) / stddev_pop(avg_buy_ratio) OVER () END AS avg_buy_ratio,
    CASE WHEN stddev_pop(avg_fear_greed) OVER () = 0 THEN 0.0 ELSE (avg_fear_greed - avg(avg_fear_greed) OVER ()) / stddev_pop(avg_fear_greed) OVER () END AS avg_fear_greed
  FROM acct_features
)
