"""The whole pipeline on documents made up for the test, with something for every stage to find."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run
from logtally.llm.storage import stored

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
INSULTS = ["grobbly", "snarfed", "blatwit"]  # invented for the test


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ha", "li") for b in ("ran", "tel", "mon", "sip", "dur", "ket", "vol", "nex")]

    def prose(n):
        return " ".join(rng.choice(words) + str(rng.randrange(100)) for _ in range(n))

    rows = [prose(60) for _ in range(240)]
    for i in range(0, 240, 4):
        rows[i] = " ".join(w for pair in zip(rows[i].split(), rng.choices(INSULTS, k=60)) for w in pair)
    lines, passage, copied = "\n".join(prose(5) for _ in range(4)), prose(40), prose(100)
    return dict(enumerate(rows)) | {
        300: f"{prose(50)}\n{lines}\n{prose(50)}", 301: f"{prose(50)}\n{lines}\n{prose(50)}",
        302: copied, 303: copied + " end", 304: f"{prose(80)} {passage} {prose(80)}", 305: f"{prose(80)} {passage} {prose(80)}",
        306: None, 307: "", 308: prose(9000)}


def save(spark, folder, texts, labels):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_finds_its_fault_and_leaves_the_rest(spark, tmp_path, texts):
    folder = save(spark, tmp_path, texts, [(i, int(i % 4 == 0)) for i in range(240)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), [texts]
    for name, stage in STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean, lines, copies, strings = kept[1:]
    assert {i for i in texts if i not in clean} == {i for i in range(240) if i % 4 == 0}
    assert lines == clean | {301: "\n".join(clean[301].split("\n")[::5])}
    assert copies == {i: t for i, t in lines.items() if i != 303}
    assert {i for i in copies if strings.get(i) != copies[i]} == {305}
    assert 150 < len(copies[305]) - len(strings[305]) < 400
    pieces = STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in pieces} == set(strings)
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in run(spark, folder).collect()) == sorted((r.doc_id, r.start, r.ids_crc32) for r in pieces)


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    assert run(spark, save(spark, tmp_path, {}, [])).count() == 0
