-- with: split
SELECT profitability_bucket, count(*) AS train_rows,
  (SELECT count(*) FROM train) / ((SELECT count(DISTINCT profitability_bucket) FROM train) * count(*)) AS weight
FROM train GROUP BY profitability_bucket
