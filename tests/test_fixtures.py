"""Hand-built cases with known answers, including the odd corners of the rules.

The lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from logtally.operators import parsing, ranking, traffic, words
from tests.lines import line_table

WORDS = ["red blue red", "Red  blue,", " red", "blue  ", "", "   ", "red\tblue", "été"]
FIXED = [
    "1\t13800000002\ta\tb\tc\td\t5\t15\t200",
    "2\t13700000001\ta\tb\tc\td\t100\t200\t200",
    "3\t15000000004\ta\tb\t\t\t1\t2\t404",
    "4\t13900000003\ta\tb\tc\td\t007\t+33",
    "5\t13700000001\ta\tb\tc\td\t10\t20\t200\textra",
    "1\t13800000002\ta\tb\tc\td\t5\t15\t200",
    "6\t01000000005\ta\tb\tc\td\t-5\t14\t200",
]
RAGGED = [
    "1\t13700000001\ta\tb\texample.test\tnews\t3\t4\t100\t200\t200",
    "2\t13700000001\ta\tb\t3\t4\t10\t20\t200",
    "3\t13800000002\t5\t6\t200",
    "4\t13900000003\ta\t7\t8\t9\t",
]
TALLY = [
    "13700000001\t110\t220\t330",
    "13800000002\t10\t30\t40",
    "13900000003\t7\t33\t40",
    "15000000004\t1\t2\t3",
    "18200000006\t900\t900\t100",
]


def test_word_count_keeps_empty_words_and_case(spark):
    counts = words.word_count(parsing.tokens(line_table(spark, WORDS)))
    got = sorted((r.word, r["count"]) for r in counts.collect())
    assert got == [("", 3), ("Red", 1), ("blue", 2), ("blue,", 1), ("red", 3), ("red\tblue", 1), ("été", 1)]


def test_token_positions(spark):
    toks = parsing.tokens(line_table(spark, [" a  b "]), keep=["line_no"], with_position=True)
    assert [(r.position, r.word) for r in toks.orderBy("position").collect()] == [(1, ""), (2, "a"), (3, ""), (4, "b")]


def test_fixed_layout_totals_and_clean_projection(spark):
    # Every line here has its own position, so the repeated text counts twice.
    lines = line_table(spark, FIXED)
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    got = sorted(tuple(r) for r in traffic.traffic_totals(parsed.records).collect())
    assert got == [("01000000005", -5, 14, 9), ("13700000001", 110, 220, 330), ("13800000002", 10, 30, 40),
                   ("13900000003", 7, 33, 40), ("15000000004", 1, 2, 3)]
    clean = parsing.clean_flow_fields(lines).records.select("phone", "upload", "download")
    assert sorted(tuple(r) for r in clean.collect()) == sorted([
        ("13800000002", "5", "15"), ("13700000001", "100", "200"), ("15000000004", "1", "2"),
        ("13900000003", "007", "+33"), ("13700000001", "10", "20"), ("13800000002", "5", "15"),
        ("01000000005", "-5", "14")])


def test_prefix_buckets(spark):
    parsed = parsing.parse_flow_lines(line_table(spark, FIXED), require_prefix=True,
                                      columns=["phone", "upload", "download"])
    buckets = traffic.with_bucket(traffic.traffic_totals(parsed.records))
    got = {}
    for r in buckets.collect():
        got.setdefault(r.bucket, []).append(r.phone)
    assert {k: sorted(v) for k, v in got.items()} == {
        0: ["13700000001"], 1: ["13800000002"], 2: ["13900000003"], 3: ["01000000005", "15000000004"]}


def test_repeated_loads_count_once(spark):
    lines = line_table(spark, FIXED[:2])
    twice = lines.unionByName(lines)
    parsed = parsing.parse_flow_lines(twice, columns=["phone", "upload", "download"])
    got = sorted(tuple(r) for r in traffic.traffic_totals(parsed.records).collect())
    assert got == [("13700000001", 100, 200, 300), ("13800000002", 5, 15, 20)]


def test_lowest_totals_keep_greatest_phone_on_ties(spark):
    rows = parsing.parse_totals_lines(line_table(spark, TALLY)).records.drop("path", "line_no")
    got = [tuple(r) for r in ranking.extreme_distinct(rows, "total", 3, ["phone", "upload", "download"]).collect()]
    assert got == [("15000000004", 1, 2, 3), ("13900000003", 7, 33, 40), ("18200000006", 900, 900, 100)]
    top = [tuple(r) for r in ranking.extreme_distinct(rows, "total", 3, ["phone", "upload", "download"],
                                                      ascending=False).collect()]
    assert top == [("13700000001", 110, 220, 330), ("18200000006", 900, 900, 100), ("13900000003", 7, 33, 40)]


@pytest.mark.parametrize("line,reason", [
    ("", "too_few_fields"),
    ("1\t2\t3", "too_few_fields"),
    ("1\t137\ta\tb\tc\td\t5\t", "too_few_fields"),
    ("1\t137\ta\tb\tc\td\tx\t1", "bad_upload"),
    ("1\t137\ta\tb\tc\td\t1.0\t1", "bad_upload"),
    ("1\t137\ta\tb\tc\td\t 12\t1", "bad_upload"),
    ("1\t137\ta\tb\tc\td\t\t1", "bad_upload"),
    ("1\t137\ta\tb\tc\td\t１２\t1", "bad_upload"),
    ("1\t137\ta\tb\tc\td\t1\t9223372036854775808", "bad_download"),
])
def test_flow_quarantine_reasons(spark, line, reason):
    q = parsing.parse_flow_lines(line_table(spark, [line])).quarantine.collect()
    assert [(r.line, r.reason) for r in q] == [(line, reason)]


def test_wide_values_do_not_wrap(spark):
    lines = line_table(spark, ["1\tp\ta\tb\tc\td\t2000000000\t0", "2\tp\ta\tb\tc\td\t2000000000\t2147483648"])
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    assert [tuple(r) for r in traffic.traffic_totals(parsed.records).collect()] == [
        ("p", 4000000000, 2147483648, 6147483648)]


def test_access_line_rules(spark):
    # The last line ends in an empty field, so its measures shift one place left.
    lines = ["1\t2", "1\tp\t1-2\t3\t200", "1\tp\t-4\t3\t200", "1\tp\t9\t5\t6\t"]
    parsed = parsing.parse_access_lines(line_table(spark, lines))
    assert sorted((r.line_no, r.reason) for r in parsed.quarantine.collect()) == [(1, "too_few_fields"), (2, "bad_upload")]
    assert sorted((r.line_no, r.upload, r.download) for r in parsed.records.collect()) == [(3, -4, 3), (4, 9, 5)]


def test_bigrams_skip_empty_words(spark):
    counts = words.bigram_count(line_table(spark, ["a  b c", "c", "", "b c"]))
    assert sorted(tuple(r) for r in counts.collect()) == [("a", "b", 1), ("b", "c", 2)]


def test_case_folding_counts_spellings(spark):
    toks = parsing.tokens(line_table(spark, ["Kalo kalo KALO kalo, ", "É é"]))
    got = sorted(tuple(r) for r in words.case_folded_count(toks).collect())
    assert got == [("kalo", 3, 3), ("kalo,", 1, 1), ("é", 2, 2)]


def test_with_position_numbers_without_gaps(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("v"))
    got = ranking.with_position(df, [F.col("v")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.v for r in got] == sorted(r.v for r in got)


def test_share_of_zero_traffic_is_null(spark):
    # All traffic cancels out, so there is no total to take a share of.
    lines = line_table(spark, ["1\t137000\ta\tb\tc\td\t5\t-5", "2\t138000\ta\tb\tc\td\t-1\t1"])
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    got = sorted(tuple(r) for r in traffic.traffic_share_by_prefix(parsed.records).collect())
    assert got == [("137", 1, 0, None), ("138", 1, 0, None)]
