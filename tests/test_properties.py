"""Generated odd inputs for the text parsers, checked against plain-Python readings of the same rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moodledger.functions.numbers import number_from_text
from moodledger.functions.times import parse_fill_time

DAY_FIRST = re.compile(r"(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def python_time(text):
    if text is None:
        return None
    for pattern, order in ((DAY_FIRST, (2, 1, 0, 3, 4, None)), (ISO, (0, 1, 2, 3, 4, 5))):
        m = pattern.fullmatch(text)
        if m:
            g = m.groups()
            y, mo, d, h, mi = (int(g[i]) for i in order[:5])
            s = int(g[order[5]]) if order[5] is not None and g[order[5]] else 0
            try:
                return dt.datetime(y, mo, d, h, mi, s)
            except ValueError:
                return None
    return None


def python_number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


digits = st.integers(min_value=0, max_value=99)
time_texts = st.one_of(
    st.builds(lambda d, m, y, h, mi: f"{d}-{m}-{y} {h}:{mi:02d}", digits, digits, st.integers(1990, 2030), digits, digits),
    st.builds(lambda d, m, y, h, mi: f"{d:02d}-{m:02d}-{y} {h:02d}:{mi:02d}", digits, digits, st.integers(1990, 2030), digits, digits),
    st.builds(lambda y, m, d, h, mi, s: f"{y}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1990, 2030), digits, digits, digits, digits, digits),
    st.builds(lambda y, m, d, h, mi: f"{y}-{m:02d}-{d:02d} {h:02d}:{mi:02d}", st.integers(1990, 2030), digits, digits, digits, digits),
    st.text(alphabet="0123456789-: /.Tx", max_size=20),
    st.none(),
)
number_texts = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.builds(lambda a, b: f" {a}.{b} ", st.integers(-10**6, 10**6), st.integers(0, 999)),
    st.text(alphabet="0123456789+-.eE ,naifNI", max_size=12),
    st.none(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_texts, min_size=1, max_size=200))
def test_parse_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", parse_fill_time("v").alias("t"))
    for row in df.collect():
        assert row["t"] == python_time(row["v"]), row["v"]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_texts, min_size=1, max_size=200))
def test_numbers_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", number_from_text("v").alias("n"))
    for row in df.collect():
        want = python_number(row["v"])
        assert (row["n"] is None and want is None) or row["n"] == want, row["v"]
