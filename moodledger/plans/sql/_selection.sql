selected AS (
  SELECT * FROM labelled WHERE account IN (SELECT DISTINCT account FROM labelled ORDER BY account LIMIT 5)
)
