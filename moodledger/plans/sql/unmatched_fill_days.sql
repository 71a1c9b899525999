-- with: enriched
SELECT date, count(*) AS fills, count(DISTINCT account) AS accounts
FROM timed
WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM fear_greed WHERE date IS NOT NULL)
GROUP BY date
