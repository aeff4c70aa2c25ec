"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.fields import split_fields
from logtally.functions.numbers import ascii_long
from logtally.functions.phones import prefix_bucket, tidy_phone_text
from logtally.functions.times import epoch_millis_to_timestamp, utc_clock_to_timestamp, utc_day, utc_hour


def cut(text: str, delimiter: str) -> list[str]:
    """Cut at every delimiter and drop trailing empty pieces (an empty text is one piece)."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def parse_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


TEXT = st.text(alphabet=st.sampled_from([" ", "\t", "a", "b", "é", "　", "\n", "+", "1"]), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_split_matches_rule(spark_for_props, texts):
    df = spark_for_props.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(split_fields("s", " ").alias("sp"), split_fields("s", "\t").alias("tp")).collect()
    for text, row in zip(texts, got):
        assert row.sp == cut(text, " ")
        assert row.tp == cut(text, "\t")


NUMBERS = ["0", "+5", "-5", "007", "-0", " 12", "12 ", "1.5", "1e3", "0x1F", "N/A", "", "１２", "+", "-",
           "9223372036854775807", "-9223372036854775808", "9223372036854775808", "+-1", "1-2", None]


def test_ascii_long_cases(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "s string")
    got = [r.v for r in df.select(ascii_long("s").alias("v")).collect()]
    assert got == [parse_long(t) for t in NUMBERS]


def test_prefix_bucket_exact_prefix(spark):
    phones = ["13712345678", "138", "1391", "136", " 137", "+8613700000000", "１３７", "13", ""]
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    assert [r.b for r in df.select(prefix_bucket("p").alias("b")).collect()] == [0, 1, 2, 3, 3, 3, 3, 3, 3]


def test_tidy_phone_text():
    # Spellings are made up for the test.
    assert tidy_phone_text(" 137 0000 0001 ") == "13700000001"
    assert tidy_phone_text("+8613700000001") == "13700000001"
    assert tidy_phone_text("１３７０００００００１") == "13700000001"
    assert tidy_phone_text("+86+8613700000001") == "+8613700000001"
    assert tidy_phone_text("　") == ""


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("1796152306677", "2026-12-01 23:30:05")], "ms string, clock string")
        row = df.select(
            F.date_format(F.to_utc_timestamp(epoch_millis_to_timestamp("ms"), "Asia/Shanghai"),
                          "yyyy-MM-dd HH:mm:ss.SSS").alias("t"),
            utc_day(utc_clock_to_timestamp("clock")).alias("d"),
            F.unix_micros(utc_hour(utc_clock_to_timestamp("clock"))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.t == "2026-12-01 19:11:46.677"
    assert str(row.d) == "2026-12-01"
    hour = datetime(2026, 12, 1, 23, tzinfo=timezone.utc)
    assert row.h == int(hour.timestamp()) * 1_000_000


def test_bad_clock_text_is_null(spark):
    df = spark.createDataFrame([(t,) for t in ["2026-13-01 00:00:00", "2026-12-01 1:00:00", "", "x"]], "c string")
    assert [r.t for r in df.select(utc_clock_to_timestamp("c").alias("t")).collect()] == [None] * 4


NUMERIC_TEXT = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{1,22}\Z", fullmatch=True),
    st.text(alphabet=st.sampled_from(["0", "7", "9", "+", "-", " ", ".", "e", "x", "１", "٣"]), max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(NUMERIC_TEXT, min_size=1, max_size=40))
def test_ascii_long_matches_python(spark_for_props, texts):
    df = spark_for_props.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(ascii_long("s").alias("v")).collect()]
    assert got == [parse_long(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_non_empty_words_drop_only_empty_words(spark_for_props, texts):
    from logtally.operators.words import non_empty_words

    df = spark_for_props.createDataFrame([(t,) for t in texts], "line string")
    got = [r.w for r in df.select(non_empty_words("line").alias("w")).collect()]
    assert got == [[w for w in cut(t, " ") if w != ""] for t in texts]
