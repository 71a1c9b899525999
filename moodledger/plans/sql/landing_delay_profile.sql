SELECT delay_days, fills, accounts, fills / sum(fills) OVER () AS share FROM (
  SELECT CAST(floor((epoch_us(received_at) / 1000 - trade_epoch) / 86400000) AS BIGINT) AS delay_days,
    count(*) AS fills, count(DISTINCT account) AS accounts
  FROM fills WHERE received_at IS NOT NULL AND trade_epoch IS NOT NULL AND NOT isnan(trade_epoch)
  GROUP BY 1
)
