split_q AS (
  SELECT CAST(floor(quantile_cont(CAST(date_diff('day', DATE '1970-01-01', date) AS DOUBLE), 0.8)) AS BIGINT) AS qday
  FROM labelled
),
split_counts AS (
  SELECT q.qday,
    count(*) FILTER (WHERE date_diff('day', DATE '1970-01-01', l.date) <= q.qday) AS n_train,
    count(*) FILTER (WHERE date_diff('day', DATE '1970-01-01', l.date) > q.qday) AS n_test
  FROM labelled l CROSS JOIN split_q q GROUP BY q.qday
),
split_days AS (
  SELECT d, row_number() OVER (ORDER BY d) AS i, count(*) OVER () AS nd
  FROM (SELECT DISTINCT date AS d FROM labelled)
),
split_cut AS (
  SELECT CASE WHEN c.n_train > 0 AND c.n_test > 0 THEN DATE '1970-01-01' + CAST(c.qday AS INTEGER)
              ELSE (SELECT d FROM split_days WHERE i = greatest(1, CAST(floor(0.8 * nd) AS BIGINT))) END AS split_date
  FROM split_counts c
),
train AS (
  SELECT l.* FROM labelled l CROSS JOIN split_cut s WHERE l.date <= s.split_date
),
test AS (
  SELECT l.* FROM labelled l CROSS JOIN split_cut s WHERE l.date > s.split_date
)
