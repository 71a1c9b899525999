-- with: enriched
SELECT account, fills, mean_leverage_proxy, pnl_std, leverage_median, fills_median, std_median,
  leverage_group, freq_group, consistency_group
FROM segments
