-- with: daily
SELECT * FROM daily
