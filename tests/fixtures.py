"""Small hand-built tables with known answers."""

import datetime as dt

FILL_SCHEMA = (
    "account string, coin string, execution_price double, size_tokens double, size_usd double, side string, "
    "timestamp_ist string, direction string, start_position double, crossed boolean, order_id bigint, "
    "closed_pnl double, fee double, tx_hash string, trade_id bigint, trade_epoch double, received_at timestamp_ntz"
)
INDEX_SCHEMA = "sentiment_epoch bigint, value bigint, classification string, date date"

# (trade_id, account, coin, side, time text, size_usd, start_position, closed_pnl, fee)
NINE = [
    (1, "a", "X", "BUY", "01-03-2024 09:00", 100.0, 0.0, 0.0, 1.0),
    (2, "a", "Y", "SELL", "01-03-2024 23:59", 200.0, 1.0, 30.0, 2.0),
    (3, "a", "X", "SELL", "02-03-2024 00:00", 300.0, -1.0, -10.0, 3.0),
    (4, "a", "X", "BUY", "25-03-2024 10:00", 400.0, 3.0, 20.0, 4.0),
    (5, "b", "X", "BUY", "01-03-2024 12:00", 50.0, -3.0, -40.0, 1.0),
    (6, "b", "X", "BUY", "03-03-2024 12:00", 60.0, 0.0, 99.0, 1.0),
    (7, "b", "Y", "SELL", "4-3-2024 9:05", 70.0, 0.0, 0.0, 1.0),
    (8, "c", "Y", "SELL", "04-03-2024 13:00", 80.0, 1.0, 5.0, 1.0),
    (9, "c", "Y", "BUY", "not a date", 90.0, 0.0, 7.0, 1.0),
]
NINE_INDEX = [
    (1709251200, 20, "Extreme Fear", dt.date(2024, 3, 1)),
    (1709337600, 40, "Fear", dt.date(2024, 3, 2)),
    (1709510400, 70, "Greed", dt.date(2024, 3, 4)),
    (1711324800, 50, "Neutral", dt.date(2024, 3, 25)),
]


def fill_row(trade_id, account, coin, side, text, size_usd, start, pnl, fee):
    return (
        account, coin, 1.0, 1.0, size_usd, side, text, "Open Long", start, True, trade_id, pnl, fee,
        f"tx{trade_id}", trade_id, 1.0e12 + trade_id, dt.datetime(2024, 3, 1, 0, 0),
    )


def nine_fills(spark):
    return spark.createDataFrame([fill_row(*r) for r in NINE], FILL_SCHEMA)


def nine_index(spark):
    return spark.createDataFrame(NINE_INDEX, INDEX_SCHEMA)
