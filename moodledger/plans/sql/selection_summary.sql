-- with: selection
SELECT count(*) AS rows, count(DISTINCT account) AS accounts, min(date) AS first_date, max(date) AS last_date FROM selected
