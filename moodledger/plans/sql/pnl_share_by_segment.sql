-- with: enriched
SELECT segment_kind, segment, mean_pnl,
  CASE WHEN min(mean_pnl) OVER (PARTITION BY segment_kind) >= 0 AND sum(mean_pnl) OVER (PARTITION BY segment_kind) <> 0
       THEN 100.0 * mean_pnl / sum(mean_pnl) OVER (PARTITION BY segment_kind) END AS share_pct
FROM (
  SELECT segment_kind, segment, avg(closed_pnl) AS mean_pnl FROM (
    SELECT 'leverage' AS segment_kind, leverage_group AS segment, closed_pnl FROM enriched
    UNION ALL SELECT 'frequency', freq_group, closed_pnl FROM enriched
    UNION ALL SELECT 'consistency', consistency_group, closed_pnl FROM enriched
  ) GROUP BY segment_kind, segment
)
