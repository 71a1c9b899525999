-- with: enriched
SELECT account, count(*) AS fills, count(DISTINCT date) AS active_days,
  CAST(sum(CAST(closed_pnl AS DECIMAL(38,18))) AS DOUBLE) AS total_pnl,
  avg(CASE WHEN closed_pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate, avg(size_usd) AS avg_size_usd,
  min(date) AS first_date, max(date) AS last_date,
  max(leverage_group) AS leverage_group, max(freq_group) AS freq_group, max(consistency_group) AS consistency_group
FROM enriched GROUP BY account
