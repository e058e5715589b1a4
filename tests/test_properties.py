"""Property tests: the typing rules agree with plain-Python statements of the
same rules on generated text, and the history merge is order-free."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rentlake.functions import epoch_ms_to_date, parse_day_first, to_money
from rentlake.operators.history import merge_history

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

EPOCH = dt.date(1970, 1, 1)


def epoch_rule(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    days = int(text) // 86_400_000
    try:
        return EPOCH + dt.timedelta(days=days)
    except OverflowError:
        return None


def money_rule(text):
    if text is None or not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", text):
        return None
    value = Decimal(text).quantize(Decimal("0.01"))
    return value if value < Decimal("100000000") else None


def day_first_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    d, m, y = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in sorted(df.select("i", fn("x")).collect())]


epoch_texts = st.one_of(
    st.integers(min_value=-4_000_000_000_000, max_value=4_000_000_000_000).map(str),
    st.text(alphabet="0123456789- a", max_size=8), st.none())
money_texts = st.one_of(
    st.decimals(min_value=0, max_value=10**9, places=2).map(str),
    st.integers(min_value=0, max_value=10**9).map(str),
    st.text(alphabet="0123456789.,- ", max_size=9), st.none())
day_texts = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))
    .map(lambda d: d.strftime("%d/%m/%Y")),
    st.tuples(st.integers(0, 39), st.integers(0, 19), st.integers(1000, 2999))
    .map(lambda t: f"{t[0]:02d}/{t[1]:02d}/{t[2]}"),
    st.text(alphabet="0123456789/- ", max_size=11), st.none())


@SETTINGS
@given(st.lists(epoch_texts, min_size=1, max_size=30))
def test_epoch_dates_follow_the_rule(spark, values):
    assert evaluate(spark, values, epoch_ms_to_date) == [epoch_rule(v) for v in values]


@SETTINGS
@given(st.lists(money_texts, min_size=1, max_size=30))
def test_money_follows_the_rule(spark, values):
    assert evaluate(spark, values, to_money) == [money_rule(v) for v in values]


@SETTINGS
@given(st.lists(day_texts, min_size=1, max_size=30))
def test_day_first_dates_follow_the_rule(spark, values):
    assert evaluate(spark, values, parse_day_first) == [day_first_rule(v) for v in values]


rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from("abc"))),
                max_size=12)


@SETTINGS
@given(rows, rows, rows)
def test_history_merge_is_a_set_union_in_any_order(spark, a, b, c):
    schema = "k int, v string"
    da, db, dc = (spark.createDataFrame(x, schema) for x in (a, b, c))
    one = merge_history(merge_history(da, db), dc)
    two = merge_history(dc, merge_history(db, da))
    expected = sorted(set(a) | set(b) | set(c), key=repr)
    assert sorted(map(tuple, one.collect()), key=repr) == expected
    assert sorted(map(tuple, two.collect()), key=repr) == expected
