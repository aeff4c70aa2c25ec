"""Exact duplicates, fill-in-the-middle cuts and vector clusters against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from logtally.llm.exact_dedup import exact_duplicates
from logtally.llm.middle_cuts import fill_in_middle, original_text
from logtally.llm.shallot_clusters import cluster_vectors, reassign

DOCS = "doc_id bigint, text string, kept string, size int, form string"  # the last three clash with names used inside
VECTORS = "vec_id bigint, embedding array<float>, near int"
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    pieces = ["a", "Bé", "漢字", " ", "  ", "\t", "\n", "\x0e", "\x1f", " ", "x" * 9, "<P", ">", "word", "😀"]
    return [None, "", " ", "\n ", "é", " end ", "a<M>b", "long " * 30_000, "x" * 70_000] + [
        "".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]


def test_cuts_equal_the_plain_rule(spark):
    rows = [(i, t, None, 5, "old") for i, t in enumerate(made_up_texts())] + [(7, "one id twice", None, 5, "old"), (None, "no id", None, 5, "old")]
    made = fill_in_middle(spark.createDataFrame(rows, DOCS).repartition(3)).withColumn("again", original_text(F.col("output"), F.col("form")))
    got = defaultdict(set)
    for r in made.collect():
        assert r.size == 5 and r.again == (r.text or "")
        got[r.doc_id, r.text].add((r.n_units, r.form, r.output, r.prefix_chars, r.middle_chars))
    forms = set()
    for i, text, *_ in rows:
        text = text or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            expected = (len(units), "plain", text, None, None)
        elif h[3] % 100 < 80:
            expected = (len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
        else:
            expected = (len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))
        forms.add(expected[1])
        assert expected in got[i, text or None] | got[i, text]
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0


def test_exact_duplicates_equal_the_plain_rule(spark):
    rng = random.Random(9)
    start = "Same start of many texts, longer than what is hashed first; "
    texts = [None, "", "É", "é", "ABC", "abc", "aBc ", "x" * 300_000, "X" * 300_000] + [
        start + rng.choice("aAbBcÉé") + rng.choice("xyzXYZ") for _ in range(150)] + ["one text in a third of the rows"] * 80
    rows = [(i * 7 % 1009, t, "old", 5, "f") for i, t in enumerate(texts)] + [(3000, "twice", "old", 5, "f")] * 2 + [(None, "abc", "old", 5, "f")]
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[(t or "").translate(lower)].append(i)
    got = exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert len(got) == len(rows)
    for r in got:
        group = groups[(r.text or "").translate(lower)]
        keep = max(i for i in group if i is not None)
        assert (r.keep_id, r.group_size, r.kept, r["size"]) == (keep, len(group), r.doc_id == keep, 5)
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> tuple[dict, np.ndarray]:
    usable = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v, *_ in rows
              if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    ids, x = [i for i, _ in usable], np.array([v for _, v in usable])
    order = sorted(range(len(ids)), key=lambda r: (hashlib.sha256(f"2:{ids[r]}".encode()).hexdigest(), x[r].tolist()))
    centroids = x[order[:k]]
    for done in range(rounds + 1):
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if done < rounds:
            centroids = np.array([x[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    return {i: (int(c), int(d)) for i, c, d in zip(ids, near, distance.min(axis=1))}, centroids


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((15, 64))
    x = np.concatenate([base[rng.integers(0, 15, 700)] + rng.standard_normal((700, 64)) * 0.3, np.repeat(base[:3], 20, axis=0)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x.astype(np.float32))]
    odd = [(2000, None, 1), (2001, [None] + [0.1] * 63, 1), (2002, [float("nan")] * 64, 1), (2003, [1.0] * 63, 1), (2004, [], 1),
           (2005, [float("inf")] + [0.0] * 63, 1), (2006, [0.0] * 64, 1), (5, rows[5][1], 1)]
    for k, made in ((40, rows + odd), (1, rows[:50]), (40, rows[:7])):
        assigned, centroids = cluster_vectors(spark.createDataFrame(made, VECTORS).repartition(3), k=k)
        expected, places = plain_clusters(made, k, 5)
        assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
        assert [r.centroid for r in centroids.orderBy("cluster").collect()] == places.tolist()
    assert [part.count() for part in cluster_vectors(spark.createDataFrame(odd[:3], VECTORS))] == [0, 0]


def test_bounds_hold_while_centroids_move():
    rng = np.random.default_rng(2)
    x = rng.integers(-20, 20, (500, 3))  # many ties
    centroids, moved = x[:30], np.zeros(30)
    near, second, upper, lower = np.zeros(500, int), np.ones(500, int), np.full(500, np.inf), np.zeros(500)
    for _ in range(12):
        reassign(x, near, second, upper, lower, centroids, moved)
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (near == distance.argmin(axis=1)).all()
        ranked = np.sqrt(np.sort(distance, axis=1))
        assert (upper >= ranked[:, 0] - 1e-6).all() and (lower <= ranked[:, 1] + 1e-6).all()
        after = centroids + rng.integers(-2, 3, centroids.shape)
        centroids, moved = after, np.sqrt(((after - centroids) ** 2).sum(axis=1))
