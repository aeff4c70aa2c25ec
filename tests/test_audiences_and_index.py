"""Set similarity, periods, repairs, keywords and the search index against plain versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import glob
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtally.operators.parsing import tokens
from logtally.operators.periods import value_periods
from logtally.operators.records import fill_with_usual
from logtally.operators.search_index import find_word, write_index
from logtally.operators.similar_sets import most_similar
from logtally.operators.words import file_keywords


@pytest.mark.parametrize("busy", [1000, 8, 1, 0])
def test_most_similar_equals_all_pairs(spark, busy):
    rng = random.Random(3)
    visits = {(f"h{rng.randrange(60):02d}", f"p{int(rng.random() ** 3 * 40)}") for _ in range(250)}
    visits |= {(f"h{i:02d}", "crawler") for i in range(60)} | {(f"only{i}", "crawler") for i in range(12)}
    visits |= {(f"pair{i}", p) for i in range(9) for p in ("crawler", f"own{i}")} | {("alone", "hermit")}
    members = defaultdict(set)
    for item, member in visits:
        members[item].add(member)
    expected = []
    for a in members:
        found = sorted((-len(members[a] & members[b]) / len(members[a] | members[b]), b) for b in members if b != a and members[a] & members[b])
        expected += [(a, k + 1, b, len(members[a] & members[b]), -s) for k, (s, b) in enumerate(found[:5])]
    df = spark.createDataFrame(sorted(visits) + sorted(visits)[:20], "host string, phone string")
    assert sorted(tuple(r) for r in most_similar(df, "host", "phone", 5, busy=busy).collect()) == sorted(expected)


def test_a_busy_member_makes_no_pair_of_every_two_items(spark):
    visits = spark.range(3000).select(F.concat(F.lit("h"), "id").alias("host"), F.explode(F.array(F.lit("crawler"), F.col("id").cast("string"))).alias("phone"))
    found = most_similar(visits, "host", "phone", 5, busy=100)
    assert found.count() == 15_000
    assert {r.other for r in found.filter("host = 'h7'").collect()} == {"h0", "h1", "h10", "h100", "h1000"}


def test_periods_equal_a_single_pass(spark):
    rng, start = random.Random(5), datetime(2026, 12, 1)
    rows, expected = [], []
    for phone, count, step in (("busy", 3000, 7), ("quiet", 40, 9000), ("once", 1, 1)):
        device, times = "d0", sorted(rng.sample(range(count * step * 2), count))
        history = []
        for second in times:
            if rng.random() < 0.05:
                device = f"d{rng.randrange(3)}"
            at = start + timedelta(seconds=second)
            rows.append((phone, at, device))
            if not history or history[-1][1] != device:
                history.append((at, device))
        ends = [at for at, _ in history[1:]] + [None]
        expected += [(phone, at, end, device) for (at, device), end in zip(history, ends)]
    rng.shuffle(rows)
    got = value_periods(spark.createDataFrame(rows, "phone string, t timestamp, device string"), "phone", "t", "device").collect()
    assert sorted(tuple(r) for r in got if r.valid_to) == sorted(e for e in expected if e[2])
    assert sorted((r.phone, r.valid_from, r.device) for r in got if not r.valid_to) == sorted((p, a, d) for p, a, e, d in expected if not e)


def test_usual_values_fill_gaps_only(spark):
    rows = [(i, "h", c) for i, c in enumerate(["b", "b", "a", "a", "z", None, None])]
    rows += [(100 + i, "big", "news" if i % 3 else None) for i in range(300)] + [(900, None, None), (901, None, "c"), (902, "none", None)]
    df = spark.createDataFrame(rows, "record_id bigint, host string, category string")
    repaired = fill_with_usual(df, "host", "category")
    got = {r.record_id: (r.host, r.category, r.filled) for r in repaired.collect()}
    usual = {"h": "a", "big": "news"}
    assert got == {i: (h, c or usual.get(h), c is None and h in usual) for i, h, c in rows}
    assert fill_with_usual(repaired.drop("filled"), "host", "category").filter("filled").count() == 0


def test_keywords_equal_a_plain_count(spark):
    rng = random.Random(8)
    texts = {f"/n/{i}": [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(0, 9))) for _ in range(6)] for i in range(7)}
    lines = spark.createDataFrame([(p, t) for p, ts in texts.items() for t in ts], "path string, line string")
    counts = {p: Counter(w for t in ts for w in t.split(" ")) for p, ts in texts.items()}
    holding = Counter(w for c in counts.values() for w in c)
    expected = []
    for path, count in counts.items():
        best = sorted((-round(n * math.log(len(texts) / holding[w]), 6), w) for w, n in count.items())[:4]
        expected += [(path, k + 1, w, -s) for k, (s, w) in enumerate(best)]
    got = file_keywords(tokens(lines, keep=["path"]), F.lit(len(texts)), 4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_one_lookup_reads_a_small_part_of_the_index(spark, tmp_path):
    rng, out = random.Random(2), str(tmp_path / "index")
    texts = [("/n/%d" % (i % 5), i // 5, " ".join(f"w{int(rng.random() ** 2 * 4000):04d}" for _ in range(12)) + " the the") for i in range(4000)]
    texts += [("/n/0", 5000, ""), ("/n/0", 5001, "  two"), ("/n/0", 5002, "   ")]
    write_index(spark.createDataFrame(texts, "path string, line_no bigint, line string"), out, files=16)
    for word in ("w0007", "the", "", "absent"):
        expected = defaultdict(list)
        for path, number, text in texts:
            if word in (text.rstrip(" ").split(" ") if text.rstrip(" ") or not text else []):
                expected[path].append(number)
        assert {r.path: r.lines for r in find_word(spark, out, word).collect()} == {p: sorted(n) for p, n in expected.items()}
    groups = [f.row_group(i).column(0).statistics for f in (pq.read_metadata(p) for p in glob.glob(f"{out}/*.parquet"))
              for i in range(f.num_row_groups)]
    assert len(groups) >= 12 and sum(s.min <= "w0007" <= s.max for s in groups) <= 2
    plan = find_word(spark, out, "w0007")._jdf.queryExecution().toString()
    assert "EqualTo(word,w0007)" in plan  # the condition reaches the file reader
