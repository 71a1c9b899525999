-- with: enriched
SELECT classification, segment_kind, segment, count(*) AS fills, avg(closed_pnl) AS mean_pnl,
  avg(CASE WHEN closed_pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM (
  SELECT classification, 'leverage' AS segment_kind, leverage_group AS segment, closed_pnl FROM enriched
  UNION ALL SELECT classification, 'frequency', freq_group, closed_pnl FROM enriched
  UNION ALL SELECT classification, 'consistency', consistency_group, closed_pnl FROM enriched
) GROUP BY classification, segment_kind, segment
