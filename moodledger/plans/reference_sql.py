"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``sql/NAME.sql`` file holds a final ``SELECT``; a first line
``-- with: a b`` names the shared blocks ``sql/_a.sql``, ``sql/_b.sql`` (lists
of common table expressions) placed in front of it. The tables are expected
as views named ``fills``, ``fear_greed`` and ``fill_exports``.
"""

from __future__ import annotations

from pathlib import Path

from ..sources.tables import FILL_COLUMNS, INDEX_COLUMNS

SQL_DIR = Path(__file__).with_name("sql")
# Blocks that depend on earlier ones, in dependency order.
_BLOCK_ORDER = ["enriched", "daily", "split", "accounts", "selection", "exports"]


def _missing(col: str, typ: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if typ == "double" else f"{col} IS NULL"


def _profile_select(table: str, cols: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS position, '{t}' AS data_type, "
        f"count(*) AS row_count, count(*) FILTER (WHERE {_missing(c, t)}) AS null_count, "
        f"count(*) - count(*) FILTER (WHERE {_missing(c, t)}) AS non_null_count FROM {table}"
        for i, (c, t) in enumerate(cols, start=1)
    ]
    return "\nUNION ALL\n".join(parts)


# Types and gaps of every column of both sources.
COLUMN_PROFILE_SQL = _profile_select("fills", FILL_COLUMNS) + "\nUNION ALL\n" + _profile_select(
    "fear_greed", INDEX_COLUMNS
)

_JOINED_COLUMNS = FILL_COLUMNS + [
    ("trade_ts", "timestamp_ntz"), ("date", "date"), ("sentiment_epoch", "bigint"), ("value", "bigint"),
    ("classification", "string"),
]
# Gaps per column of the fills-to-index left join, before rows are dropped.
JOIN_NULL_COUNTS_SQL = "-- with: enriched\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {_missing(c, t)}) AS null_count FROM joined"
    for c, t in _JOINED_COLUMNS
)

_MODEL_FEATURES = [
    "trades_count", "unique_coins", "total_volume_usd", "avg_trade_size_usd", "realized_pnl", "mean_trade_pnl",
    "total_fees", "mean_leverage_proxy", "max_leverage_proxy", "win_rate", "fear_greed_value", "buy_ratio",
]


def _feature_stats(col: str) -> str:
    x = f"CAST({col} AS DOUBLE)"
    clamped = f"CASE WHEN {x} > 1e12 THEN 1e12 WHEN {x} < -1e12 THEN -1e12 ELSE {x} END"
    return (
        f"SELECT '{col}' AS feature, count(*) FILTER (WHERE v IS NULL) AS null_count, median AS median, "
        f"avg(COALESCE(v, median)) AS mean, stddev_pop(COALESCE(v, median)) AS std "
        f"FROM (SELECT {clamped} AS v, quantile_cont({clamped}, 0.5) OVER () AS median FROM train) "
        f"GROUP BY median HAVING count(v) > 0"
    )


# Median fill and population scaling statistics of the model features on training rows.
TRAINING_FEATURE_STATS_SQL = "-- with: split\n" + "\nUNION ALL\n".join(_feature_stats(c) for c in _MODEL_FEATURES)

_GENERATED = {
    "column_profile": COLUMN_PROFILE_SQL,
    "join_null_counts": JOIN_NULL_COUNTS_SQL,
    "training_feature_stats": TRAINING_FEATURE_STATS_SQL,
}


def compose(text: str) -> str:
    """Prefix a statement with the shared blocks named on its ``-- with:`` line."""
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- with:"):
        return text
    wanted = set(first[len("-- with:"):].split())
    # A later block needs the earlier ones.
    last = max(_BLOCK_ORDER.index(b) for b in wanted)
    blocks = [(SQL_DIR / f"_{b}.sql").read_text().strip() for b in _BLOCK_ORDER[: last + 1]]
    body = "\n".join(text.lstrip().splitlines()[1:])
    return "WITH " + ",\n".join(blocks) + "\n" + body


def reference_sql(name: str) -> str:
    """The composed reference statement for query ``name``."""
    if name in _GENERATED:
        return compose(_GENERATED[name])
    return compose((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted({p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_")} | set(_GENERATED))
