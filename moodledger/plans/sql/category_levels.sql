-- with: split
SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS INTEGER) AS level_index,
  train_rows, row_number() OVER (PARTITION BY feature ORDER BY train_rows DESC, level ASC) = 1 AS is_mode
FROM (
  SELECT feature, level, count(*) AS train_rows FROM (
    SELECT 'market_regime' AS feature, market_regime AS level FROM train
    UNION ALL SELECT 'leverage_bucket', leverage_bucket FROM train
    UNION ALL SELECT 'frequency_bucket', frequency_bucket FROM train
    UNION ALL SELECT 'consistency_bucket', consistency_bucket FROM train
  ) WHERE level IS NOT NULL GROUP BY feature, level
)
