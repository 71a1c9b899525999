-- with: enriched
SELECT timestamp_ist, count(*) AS rows FROM timed WHERE trade_ts IS NULL GROUP BY timestamp_ist
