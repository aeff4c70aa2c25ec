"""Vector operators against brute force, and the toxicity model on held-out rows; all rows are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from logtally.llm import exact_topk
from logtally.llm.cap_filters import CAP, FEWEST, codewords, decode_filters, similar_vectors
from logtally.llm.exact_topk import exact_top_k
from logtally.llm.gated_network import _gradients, _pool, _run, new_network
from logtally.llm.toxicity import score_toxicity, train_toxicity
from tests.test_plans import plan

SCHEMA = "vec_id bigint, embedding array<float>, label int"
ODD = [(900, None, 1), (901, [None] + [0.1] * 15, 1), (902, [float("nan")] * 16, 1), (903, [0.0] * 16, 1), (904, [], 1),
       (905, [float("inf")] + [0.0] * 15, 1), (906, [1.0] * 7, 1)]


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    near = base[rng.integers(0, 40, 160)] + rng.standard_normal((160, 16)) * 0.12
    every = np.concatenate([base, near, base[:10]]).astype(np.float32)
    return [(i, v.tolist(), None if i % 50 == 49 else i % 2) for i, v in enumerate(every)]


def test_vector_links_equal_brute_force(spark):
    rows = made_up_vectors()
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.98
    links = {i: [j for j in range(len(rows)) if j != i and close[i, j] and rows[i][2] is not None and rows[i][2] == rows[j][2]]
             for i in range(len(rows))}
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    assert {i: got[i].n_links for i in links} == {i: len(other) for i, other in links.items()}
    assert all(got[i].component_id == got[j].component_id <= i for i in links for j in links[i])
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in ODD)
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_are_all_directions_above_the_cap():
    units = np.random.default_rng(3).standard_normal((50, 48))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    a, b, c, d = codewords(48)
    every = (a[:, None, None, None] + b[:, None, None] + c[:, None] + d).reshape(-1, 48) / 2
    near = units @ every.T
    row, filters = decode_filters(units, codewords(48))
    for i in range(len(units)):
        wanted = set(np.flatnonzero(near[i] >= CAP / 48 ** 0.5)) | set(np.argsort(-near[i])[:FEWEST])
        assert sorted(filters[row == i]) == sorted(wanted)


def test_pairs_with_their_length_in_few_components_are_linked(spark):
    rng = np.random.default_rng(8)
    strong = np.repeat(rng.standard_normal((100, 16)), 2, axis=0)
    x = np.concatenate([strong, rng.standard_normal((200, 48)) * 0.02], axis=1).astype(np.float32)
    units = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    found = similar_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA)).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.tolist())) and links.min() == 1


def test_top_k_equals_brute_force(spark):
    rows = made_up_vectors()
    x = np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(int)
    found = exact_top_k(spark.createDataFrame(rows + ODD, SCHEMA), F.col("vec_id") % 20 == 0, k=7).collect()
    for q in range(0, len(rows), 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(len(rows)) if i != q)[:7]
        got = sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert got == [(k + 1, *b) for k, b in enumerate(best)]
    assert exact_top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_an_id_under_two_labels_joins_no_groups(spark):
    a, b = [1.0, 0.0, 0.0, 0.1], [0.0, 1.0, 0.2, 0.0]
    rows = [(1, a, 1), (5, a, 1), (5, b, 2), (7, b, 2), (7, b, 2)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (5, 1, 1, False), (5, 2, 5, True), (7, 2, 5, False), (7, 2, 5, False)]


def test_repeated_rows_are_searched_once_and_found_as_often_as_they_stand(spark):
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (0, [-1.0, 0.0], 1), *[(i, [float(i), 0.0], 1) for i in range(1, 5)], (4, [4.0, 0.0], 1)]
    found = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=3, scale=1).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, -1), (1, 4, 4), (2, 2, -2), (2, 4, 4), (3, 3, -3), (3, 3, 3)]


def test_blocks_of_vectors_are_searched_like_one(spark, monkeypatch):
    rows = [(i, np.random.default_rng(i).integers(-9, 9, 6).astype(float).tolist(), 1) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole = exact_top_k(docs, F.col("vec_id") % 20 == 0, k=60, scale=1).collect()
    monkeypatch.setattr(exact_topk, "BLOCK_ROWS", 40)  # some blocks hold fewer than k rows
    for k in (60, 5):
        parts = exact_top_k(docs, F.col("vec_id") % 20 == 0, k=k, scale=1).collect()
        assert sorted(parts) == sorted(r for r in whole if r["rank"] <= k) and len(parts) == 15 * k


def test_no_copies_of_queries_or_vectors_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "BLOCK_ROWS", 40)
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0], 1) for i in range(300)], SCHEMA)
    assert "Broadcast" not in plan(exact_top_k(vectors, F.col("vec_id") % 2 == 0, k=3))


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    net, x, there = new_network(3), rng.standard_normal((4, 5, 3)), np.ones((4, 5), bool)
    there[1, 3:] = False
    y = np.array([0.0, 1, 1, 0])

    def loss(n):
        states = np.concatenate([_run(lambda t: x[:, t] @ n[f"in_{d}"] + n[f"shift_{d}"], there, n[f"state_{d}"], d)
                                 for d in ("forth", "back")], axis=2)
        z = _pool(n, states, there)[3]
        return np.mean(np.logaddexp(0, z) - y * z)

    for name, grad in _gradients(net, x, there, y, np.ones(4)).items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        up, down = ({**net, name: net[name].copy()} for _ in range(2))
        up[name][place] += 1e-5
        down[name][place] -= 1e-5
        assert abs((loss(up) - loss(down)) / 2e-5 - grad[place]) < 1e-6


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    words, insults = [f"w{i}" for i in range(300)], ["grobbly", "snarfed", "blatwit"]  # invented insults
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=rng.choice((5, 40, 300)))
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text) + 1), rng.choice(insults))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id bigint, text string")
    known = spark.createDataFrame(labels + [(5, None)], "doc_id bigint, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, known, usable=F.col("doc_id") < 400)).collect()}
    right = [scored[i].is_toxic == bool(label) for i, label in labels if i >= 400]
    assert sum(right) / len(right) > 0.95 and not scored[1000].is_toxic and not scored[1001].is_toxic


def test_without_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id bigint, text string")
    for labels in ([], [(1, 1)]):
        model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r.toxicity for r in score_toxicity(docs, model).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), model).count() == 0
