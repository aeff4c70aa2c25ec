"""Queries without exact SQL: checked against exact answers and their error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from logtally.functions.phones import tidy_phone_text
from logtally.plans import notes, records, traffic_log
from tests.conftest import duck_for, scale_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return scale_folder(request.param)


def test_approx_distinct_words_within_five_percent(spark, folder):
    exact = dict(duck_for(folder).execute(
        f"SELECT directory, count(DISTINCT word) FROM (SELECT regexp_extract(path, '^(.*/)', 1) AS directory, "
        f"unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines) GROUP BY 1").fetchall())
    got = {r.directory: r.words_estimate for r in notes.approx_distinct_words(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_distinct_phones_within_five_percent(spark, folder):
    exact = {str(d): n for d, n in duck_for(folder).execute(
        "SELECT CAST(timezone('UTC', report_time) AS DATE), count(DISTINCT phone) FROM flow_records "
        "WHERE phone IS NOT NULL AND report_time IS NOT NULL GROUP BY 1").fetchall()}
    got = {str(r.day): r.phones_estimate for r in records.approx_distinct_phones_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_top_words_bounds(spark, folder):
    counts = {r.word: r["count"] for r in notes.word_count(spark, folder).collect()}
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    got = notes.approx_top_words(spark, folder).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.est_count - counts[r.word]) <= 0.0005 * n
        assert counts[r.word] >= twentieth - 0.001 * n


def test_heavy_hitters_bounds(spark, folder):
    per_phone = {r.phone: r.est_lines for r in traffic_log.heavy_hitter_phones(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(traffic_log.HEAVY_HITTER_PHONES_SQL.replace(
        "SELECT * FROM per_phone WHERE est_lines >= 0.01 * (SELECT sum(est_lines) FROM per_phone)",
        "SELECT * FROM per_phone")).fetchall())
    n = sum(exact.values())
    for phone, lines in exact.items():
        if lines >= 0.01 * n:
            assert phone in per_phone
        if lines < 0.009 * n:
            assert phone not in per_phone
    for phone, est in per_phone.items():
        assert abs(est - exact[phone]) <= 0.001 * n


def test_quantiles_within_rank_bound(spark, folder):
    con = duck_for(folder)
    rows = con.execute(
        "WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM flow_records) QUALIFY row_number() OVER "
        "(PARTITION BY record_id ORDER BY arrived DESC) = 1) "
        "SELECT CASE substr(phone, 1, 3) WHEN '137' THEN 0 WHEN '138' THEN 1 WHEN '139' THEN 2 ELSE 3 END, "
        "upload + download FROM c WHERE upload IS NOT NULL AND download IS NOT NULL AND length(phone) >= 3").fetchall()
    by_bucket: dict[int, list[int]] = {}
    for b, t in rows:
        by_bucket.setdefault(b, []).append(t)
    got = {r.bucket: r for r in records.traffic_quantiles_by_bucket(spark, folder).collect()}
    assert set(got) == set(by_bucket)
    for b, values in by_bucket.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[b].p50), (0.9, got[b].p90), (0.99, got[b].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sampled_category_traffic_is_repeatable_and_close(spark, folder):
    a = sorted((tuple(r) for r in records.sampled_category_traffic(spark, folder).collect()), key=str)
    b = sorted((tuple(r) for r in records.sampled_category_traffic(spark, folder).collect()), key=str)
    assert a == b
    total_sampled = sum(r[1] for r in a)
    current = records.upsert_latest_records(spark, folder).count()
    assert abs(total_sampled - 0.01 * current) <= 5 * math.sqrt(0.01 * current) + 5


def test_normalized_phone_totals_match_pandas(spark, folder):
    con = duck_for(folder)
    cur = con.execute(
        "SELECT phone, upload, download FROM (SELECT * FROM (SELECT DISTINCT * FROM flow_records) "
        "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived DESC) = 1) WHERE phone IS NOT NULL").df()
    cur["tidy"] = cur["phone"].map(tidy_phone_text)
    cur = cur[cur["tidy"] != ""]
    exp = cur.groupby("tidy").agg(spellings=("phone", "nunique"), records=("phone", "size"),
                                  upload=("upload", lambda s: int(s.fillna(0).sum())),
                                  download=("download", lambda s: int(s.fillna(0).sum())))
    got = records.normalized_phone_totals(spark, folder).toPandas().set_index("phone")
    assert set(got.index) == set(exp.index)
    for col in ["spellings", "records", "upload", "download"]:
        assert (got.loc[exp.index, col].astype("int64") == exp[col].astype("int64")).all()


def test_usage_segments_cover_every_phone(spark, folder):
    seg = records.usage_segments(spark, folder).toPandas()
    totals = records.record_traffic_totals(spark, folder).toPandas()
    assert sorted(seg["phone"]) == sorted(totals["phone"])
    assert set(seg["segment"]) <= {0, 1, 2, 3}
    mean = seg.groupby("segment")["total"].median().sort_index()
    assert list(mean.index) == sorted(mean.index)


def test_phone_groups_match_union_find(spark, folder):
    edges = duck_for(folder).execute(
        "SELECT DISTINCT phone, device_mac FROM flow_records WHERE device_mac IS NOT NULL AND length(phone) >= 3"
    ).fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device: dict[str, str] = {}
    for phone, device in edges:
        find(phone)
        if device in by_device:
            a, b = find(phone), find(by_device[device])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_device[device] = phone
    expected = {p: find(p) for p in parent}
    # the root is the smallest member, since unions always keep the smaller root
    got = {r.phone: r.group_phone for r in records.phone_variant_groups(spark, folder).collect()}
    assert got == expected


def test_pandas_is_available():
    assert pd.__version__


def test_components_on_a_long_chain(spark):
    from logtally.operators.graph import connected_components

    # A chain p000-d0-p001-d1-...: one component whose smallest member is p000.
    n = 64
    edges = [(f"p{i:03d}", f"d{i}") for i in range(n)] + [(f"p{i + 1:03d}", f"d{i}") for i in range(n)]
    edges += [("q1", "e1"), ("q0", "e1"), ("q2", "e2")]
    df = spark.createDataFrame(edges, "phone string, device string")
    got = {r.phone: r.component for r in connected_components(df, "phone", "device").collect()}
    assert all(got[f"p{i:03d}"] == "p000" for i in range(n + 1))
    assert got["q1"] == "q0" and got["q0"] == "q0" and got["q2"] == "q2"
