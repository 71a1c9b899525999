-- with: selection
SELECT date, avg(realized_pnl) AS avg_realized_pnl, count(*) AS accounts FROM selected GROUP BY date
