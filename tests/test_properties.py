"""Property checks of row-level rules against plain-Python statements of them."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from ledgerline.functions.dates import parse_sale_date, shift_to_year
from ledgerline.operators.profiling import histogram

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
US = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


def expected_date(text):
    if text is None:
        return None
    try:
        if ISO.fullmatch(text):
            y, m, d = text.split("-")
            return dt.date(int(y), int(m), int(d))
        if US.fullmatch(text):
            m, d, y = text.split("/")
            return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None
    return None


digits = st.integers(min_value=0, max_value=40)
date_texts = st.one_of(
    st.none(),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", digits, digits, st.integers(1, 9999)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), digits, digits),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1, 99999), digits, digits),
    st.text(alphabet="0123456789/-a ", max_size=12),
)

slow = settings(max_examples=25, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@slow
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_sale_date_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_sale_date("d")).collect()]
    assert got == [expected_date(t) for t in texts]


@slow
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)),
                min_size=1, max_size=30), st.integers(1901, 2099))
def test_shift_keeps_month_and_day(spark, days, year):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(shift_to_year("d", year)).collect()]
    for before, after in zip(days, got):
        last = calendar.monthrange(year, before.month)[1]
        assert after == dt.date(year, before.month, min(before.day, last))


@slow
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=60), st.integers(1, 40))
def test_histogram_counts_edges_at_or_below(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.bin: r.n for r in histogram(df, "v", bins).collect()}
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    want = {b: 0 for b in range(bins)}
    for v in values:
        want[sum(1 for i in range(1, bins) if lo + i * width <= v)] += 1
    assert got == want
