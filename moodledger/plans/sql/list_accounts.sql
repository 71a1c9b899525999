-- with: daily
SELECT row_number() OVER (ORDER BY account) AS position, account FROM (SELECT DISTINCT account FROM labelled)
