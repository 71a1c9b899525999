-- with: enriched
SELECT account, count(*) AS fills, avg(CASE WHEN closed_pnl > 0 THEN 1.0 ELSE 0.0 END) AS win_rate
FROM kept GROUP BY account
ORDER BY win_rate DESC, account ASC
