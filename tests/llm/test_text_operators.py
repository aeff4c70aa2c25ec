"""Token, line, string and similarity operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_pipeline import without_near_copies
from logtally.llm import chunks
from logtally.llm.cells import local_roots
from logtally.llm.chunks import TextEncoder
from logtally.llm.jaccard_forest import DEEPEST, TREES, similar_documents, trie_groups
from logtally.llm.line_dedup import remove_repeated_lines
from logtally.llm.merge_dropout import MergeAgenda, decode_documents, segment_documents
from logtally.llm.packing import choose_cuts, pack_documents
from logtally.llm.queries import varied_segmentation
from logtally.llm.suffix_dedup import longest_previous_factors, remove_repeated_strings
from logtally.llm.token_counts import count_tokens
from logtally.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files

SCHEMA = "doc_id bigint, text string, lang string, start int"  # ``start`` clashes with a result column


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_rows() -> list[tuple]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghié漢", k=rng.randint(1, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=n)) + "." for n in (3, 60, 200, 90, 2000)]
    odd = [None, "", " ", "  two  spaces ", "end \n\n next\t tab", "<|endoftext|> a<|endoftext|>", "▁mark", "İ ΑΣ don't 12345",
           "x" * 5000, prose[1], prose[1], prose[2] + " more " + prose[3], "A\n" + prose[1] + "\nB\n" + prose[3]]
    return [(i * 7 % 31, t, "xx", None) for i, t in enumerate(prose + odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in made_up_rows()}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(docs, nothing, name):
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary(name)).collect()}
    assert got == {i: len(ids) for i, ids in library_ids(name).items()}
    assert count_tokens(nothing, vocabulary(name)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_around_all_white_space(name):
    rng = random.Random(3)
    pieces = ["a", "Bé", "漢字かな", " ", " ", "  ", "\t", "\n\n", "\r\n", "\x85", "\xa0", "\u3000", "\u2009", "\x1c", "end.", "don't",
              "12", "<|endoftext|>", "<|", "İ", "Σ", "😀", "ab" * 30]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 20))) for _ in range(3000)] + [None]
    encoder, library = TextEncoder(vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    for part in (texts[:1500], texts[1500:]):
        ids, ends, _, _ = encoder(pa.array(part, pa.string()))
        assert [i.tolist() for i in np.split(ids, ends[:-1])] == [
            e.ids for e in library.encode_batch([t or "" for t in part], add_special_tokens=False)]


def test_kept_chunks_have_a_byte_limit(monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_CHUNKS", 50)
    encoder = TextEncoder(vocabulary("byte_bpe_50k.json"))
    for i in range(5):
        encoder(pa.array([" ".join(f"w{i}x{k}" for k in range(40)) + "  " + "long" * 5000]))
    kept = encoder.chunk_ids
    assert len(kept.known) == len(kept.starts) == 50 and max(map(len, kept.known)) <= chunks.LONGEST_CACHED
    assert len(kept.ids) <= 50 * chunks.LONGEST_CACHED


def test_numbers_survive_the_variable_length_code():
    rng = np.random.default_rng(0)
    for count in (0, 1, 3, 4, 5, 1000):
        values = (rng.integers(0, 2 ** 32, count) >> rng.integers(0, 32, count)).astype(np.uint32)
        assert np.array_equal(decode_numbers(*encode_numbers(values), count), values)


def test_token_files_hold_all_ids_in_order(spark, docs, nothing, tmp_path):
    write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path / "files"))
    expected, start = {}, 0
    for i, ids in sorted(library_ids("byte_bpe_50k.json").items()):
        expected[i] = (start, len(ids) + 1, crc(ids + [0]))
        start += len(ids) + 1
    assert {r.doc_id: tuple(r)[1:] for r in read_token_files(spark, str(tmp_path / "files")).collect()} == expected
    write_token_files(nothing, vocabulary("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    rows = pack_documents(docs, vocabulary("word_bpe_49k.json"), length=64).collect()
    for i, ids in library_ids("word_bpe_49k.json").items():
        ids, place = ids + [2], 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (place, len(ids), crc(ids[place:place + r.length]))
            place += r.length
        assert place == len(ids)
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert pack_documents(nothing, vocabulary("word_bpe_49k.json")).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    for _ in range(30):
        ends, penalties = np.cumsum(rng.integers(1, 9, 9)), rng.integers(0, 6, 9)

        def cost(cuts):
            windows = np.diff([0, *ends[cuts]])
            return np.inf if max(windows) > 12 else (12 - windows[:-1]).sum() + penalties[cuts[:-1]].sum()

        every = [[j for j in range(8) if bits >> j & 1] + [8] for bits in range(256)]
        assert cost(choose_cuts(ends, penalties, 12).tolist()) == min(map(cost, every))


def test_segmentation_varies_and_decodes(docs, nothing):
    path = vocabulary("piece_bpe_32k.model")
    plain = {r.doc_id: r.ids for r in segment_documents(docs, path, dropout=0.0).collect()}
    library = SentencePieceProcessor(model_file=path)
    assert all(plain[i] == library.encode(t or "") for i, t, *_ in made_up_rows() if "▁" not in (t or ""))
    varied = segment_documents(docs, path, dropout=0.3).collect()
    assert all(r.restored for r in varied) and any(r.ids != plain[r.doc_id] for r in varied)
    assert varied == segment_documents(docs, path, dropout=0.3).collect()
    again = decode_documents(segment_documents(docs, path, dropout=0.3), path)
    assert {r.doc_id: r.text for r in again.collect()} == {i: t or "" for i, t, *_ in made_up_rows()}
    assert segment_documents(nothing, path).count() == 0


def test_words_merged_side_by_side_equal_those_merged_alone():
    agenda = MergeAgenda(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.2)
    words = ["", " ", "a", " the", " segmentation", " ▁x", "\0", " 漢字かな", "  ", " " + "long" * 12, "é🙂", " the"] * 4
    which = np.arange(20 * len(words)) % len(words)
    keys = np.random.default_rng(7).integers(0, 2 ** 64, len(which), np.uint64)
    ids, sizes, taken = agenda.segment_words(words, which, keys)
    ends = np.cumsum(sizes)
    assert [ids[ends[t] - sizes[t]:ends[t]].tolist() for t in taken] == [
        agenda.segment(words[w], int(k)) for w, k in zip(which, keys)]


def test_a_word_varies_between_and_within_documents(spark):
    path = vocabulary("piece_bpe_32k.model")
    rows = [(i, "segmentation") for i in range(200)] + [(1000, " ".join(["segmentation"] * 200))]
    ids = {r.doc_id: r.ids for r in segment_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), path).collect()}
    model = SentencePieceProcessor(model_file=path)
    pieces = " ".join(model.id_to_piece(i) for i in ids.pop(1000)).split("▁")[1:]
    assert len(set(map(tuple, ids.values()))) > 4 and len(set(pieces)) > 4


def test_the_segmentation_itself_is_returned(spark, sf0001):
    row = varied_segmentation(spark, sf0001).filter("n_tokens > 0").first()
    assert len(row.ids) == row.n_tokens and crc(row.ids) == row.ids_crc32


def test_strings_seen_earlier_are_removed(docs, nothing):
    seen, expected = set(), {}
    for i, t, *_ in sorted(made_up_rows()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        expected[i] = bytes(c for c, g in zip(data, gone) if not g)
    cut = remove_repeated_strings(docs.withColumn("_id", F.lit("mine")))
    assert cut.columns[:5] == [*docs.columns, "_id"] and cut.filter("_id = 'mine'").count() == len(expected)
    assert {r.doc_id: bytes(r.kept_bytes) for r in cut.collect()} == expected
    for r in remove_repeated_strings(docs, whole_characters=True).collect():
        bytes(r.kept_bytes).decode()
    assert remove_repeated_strings(nothing).count() == 0


def test_factors_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(40):
        text = rng.integers(97, 100, rng.integers(2, 60)).astype(np.uint8).tobytes()
        order = sorted(range(len(text)), key=lambda i: text[i:])

        def common(i, j):
            return next((k for k in range(len(text)) if text[i + k:i + k + 1] != text[j + k:j + k + 1] or max(i, j) + k >= len(text)), len(text))

        shared = np.array([0] + [common(i, j) for i, j in zip(order, order[1:])])
        expected = [max((common(i, j) for j in range(i)), default=0) for i in order]
        for least in (1, 3):
            factors = longest_previous_factors(shared, np.array(order), least)
            assert factors.tolist() == [f if f >= least else 0 for f in expected]


def test_equal_rows_do_not_repeat_each_other(spark):
    rng = random.Random(4)
    short, other, long = (" ".join(str(rng.random()) for _ in range(n)) for n in (20, 20, 26_000))
    rows = [(5, short), (5, short), (None, other), (None, other), (7, short), (8, other), (9, long), (9, long), (9, long)]
    expected = sorted([(5, short), (5, short), (0, other), (0, other), (7, ""), (8, ""), (9, long), (9, long), (9, long)])
    for parts in (1, 4):
        cut = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts))
        assert sorted((r.doc_id or 0, bytes(r.kept_bytes).decode()) for r in cut.collect()) == expected


def test_one_of_several_equal_rows_stays(spark):
    rows = [(5, "a b c d e f g"), (5, "a b c d e f g"), (6, "a b c d e f g"), (None, "h i j"), (None, "h i j"), (7, None), (7, None)]
    kept = without_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "h i j"), (5, "a b c d e f g"), (7, None)]


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    base, other = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    rows = [(1, base), (1, base), (2, base + " end"), (3, other), (3, base + " fin"), (9, "short text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("node", F.lit(1)).withColumn("version", F.lit("a"))
    found = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert found == [(1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 0, 3), (3, 3, 1), (9, 0, 9)]
    assert sorted((r.doc_id, r.text) for r in without_near_copies(spark, docs, "").collect()) == [(1, base), (3, other), (9, "short text")]


def test_a_subtree_joins_what_all_pairs_join():
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 256, (12, TREES * DEEPEST), dtype=np.uint8)[rng.integers(0, 12, 300)]
    marks = np.where(rng.random(marks.shape) < rng.choice([0.02, 0.3], (300, 1)), rng.integers(0, 256, marks.shape), marks).astype(np.uint8)
    a, b = np.nonzero((marks[:, None] == marks[None]).mean(axis=2) >= 0.6)
    expected = local_roots(a, b, np.arange(300))
    group = trie_groups(marks, 3, 4, 0.6)
    assert len(set(zip(group.tolist(), expected.tolist()))) == len(set(group.tolist())) == len(set(expected.tolist())) > 12


def test_repeated_lines_go_from_the_later_place(spark, nothing):
    long = "a line that is long enough to count as a run of its own, all alone"
    rows = [(1, f"x\n{long}\ny", "a", 1), (2, f"{long} \nnew", "b", 2), (3, "p\nq\nr\ns", "c", 3), (4, "0\np\nq\nr\n1\nx", "d", 4),
            (5, None, "e", 5), (6, "", "f", 6), (7, f"{long}\n{long}", "g", 7), (7, f"{long}\n{long}", "g", 7), (None, long, None, None)]
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).filter("doc_id <> 5").collect())
    # The row without an id sorts first, so its copy of the long line is the one that stays.
    assert got == [(1, "x\ny", 1), (2, "new", 1), (3, "p\nq\nr\ns", 0), (4, "0\n1\nx", 3), (6, "", 0), (7, "", 2), (7, "", 2)]
    assert remove_repeated_lines(nothing).count() == 0


def test_every_repeated_run_of_lines_goes(spark):
    rng = random.Random(6)
    lines = ["", "", "", "a", "b", "c", "d", "e" * 35, "f" * 35, "g" * 70]
    texts = [[rng.choice(lines) for _ in range(rng.randint(1, 12))] for _ in range(60)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for start in range(len(text)):
            for stop in range(start + 1, min(start + 3, len(text)) + 1):  # longer runs are made up of these
                run = tuple(text[start:stop])
                if len(run) == 3 and any(run) or sum(map(len, run)) >= 60:
                    gone |= set(range(start, stop)) if run in seen else set()
                    seen.add(run)
        expected[i] = [line for k, line in enumerate(text) if k not in gone]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id: (r.text, r.n_lines - r.n_removed) for r in remove_repeated_lines(docs).collect()} == {
        i: ("\n".join(kept), len(kept)) for i, kept in expected.items()}


def test_blank_lines_alone_are_no_repeat_and_all_columns_stay(spark):
    texts = ["one\n\n\n\ntwo", "three\n\n\n\nfour", "p\nq\nr", "p\nq\nr\ns"]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id int, text string, `row` int, `_document` string")
    cut = remove_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "n_lines", "n_removed"]
    assert sorted(map(tuple, cut.collect())) == [(0, texts[0], 0, "x", 5, 0), (1, texts[1], 1, "x", 5, 0), (2, texts[2], 2, "x", 3, 0), (3, "s", 3, "x", 4, 3)]


def test_links_equal_all_pairs(spark, nothing):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = [(0, None), (1, ""), (2, "too short"), (3, "too short")]
    for group in range(12):
        base = rng.choices(words, k=120)
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(120)] = rng.choice(words)
            rows.append((len(rows), " ".join(edited)))
    sets = {}
    for i, t in rows:
        w = (t or "").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if j != i and s and len(s & sets[j]) >= 0.8 * len(s | sets[j])} for i, s in sets.items()}
    got = {r.doc_id: r for r in similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(other) for i, other in links.items()}
    assert all(got[i].class_id == got[j].class_id for i in links for j in links[i])
    assert similar_documents(nothing).count() == 0
