-- with: daily
SELECT account, max(date) AS date, arg_max(realized_pnl, date) AS realized_pnl, arg_max(trades_count, date) AS trades_count
FROM labelled GROUP BY account
