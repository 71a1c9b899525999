-- with: split
SELECT s.split_date,
  (SELECT count(*) FROM labelled WHERE date <= s.split_date) AS train_rows,
  (SELECT count(*) FROM labelled WHERE date > s.split_date) AS test_rows
FROM split_cut s
