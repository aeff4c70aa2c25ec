"""Jobs that write files: exact text, order, save modes, layouts and guards.

The lines, files and records are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from logtally.plans import jobs
from logtally.sources.sinks import OutputOverlapsInput, check_output_path
from tests.lines import line_table
from tests.test_fixtures import FIXED, TALLY, WORDS


def read_text_files(folder: str) -> list[str]:
    out = []
    for name in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count_text_in_byte_order(spark, tmp_path):
    out = str(tmp_path / "wc")
    jobs.word_count_job(line_table(spark, WORDS), out)
    assert read_text_files(out) == ["\t3", "Red\t1", "blue\t2", "blue,\t1", "red\t3", "red\tblue\t1", "été\t1"]
    jobs.word_count_job(line_table(spark, ["x"]), out)
    assert read_text_files(out) == ["x\t1"]


def test_word_count_dir_fails_if_output_exists_and_allows_inner_output(spark, tmp_path):
    src = tmp_path / "wordcount"
    (src / "sub").mkdir(parents=True)
    (src / "a.log").write_text("red blue red\nRed  blue,\n red\nblue  \n", encoding="utf-8")
    (src / "b.log").write_bytes("\r\n   \r\nred\tblue\r\nété\r\n".encode("utf-8"))
    (src / "zero.log").write_text("")
    (src / "_marker").write_text("hidden words")
    (src / ".hidden").write_text("hidden words")
    (src / "sub" / "c.log").write_text("deeper words")
    out = str(src / "result")
    jobs.word_count_dir_job(spark, str(src), out)
    assert read_text_files(out) == ["\t3", "Red\t1", "blue\t2", "blue,\t1", "red\t3", "red\tblue\t1", "été\t1"]
    with pytest.raises(AnalysisException):
        jobs.word_count_dir_job(spark, str(src), out)


def test_lines_from_text_numbers_lines(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"one\r\ntwo\n\nfour\n")
    rows = jobs.lines_from_text(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "one"), (2, "two"), (3, ""), (4, "four")]


def test_totals_overwrite_and_guard(spark, tmp_path):
    src = tmp_path / "lines.parquet"
    line_table(spark, FIXED).write.parquet(str(src))
    lines = spark.read.parquet(str(src))
    out, quarantine = str(tmp_path / "res"), str(tmp_path / "quarantine")
    jobs.traffic_totals_job(lines, out, quarantine)
    assert read_text_files(out) == ["01000000005\t-5\t14\t9", "13700000001\t110\t220\t330",
                                    "13800000002\t10\t30\t40", "13900000003\t7\t33\t40", "15000000004\t1\t2\t3"]
    assert spark.read.parquet(quarantine).count() == 0
    with pytest.raises(OutputOverlapsInput):
        jobs.traffic_totals_job(lines, str(src))
    with pytest.raises(OutputOverlapsInput):
        jobs.traffic_totals_job(lines, str(tmp_path))
    assert spark.read.parquet(str(src)).count() == len(FIXED)


def test_quarantine_table(spark, tmp_path):
    lines = line_table(spark, FIXED + ["", "1\tp\ta\tb\tc\td\tN/A\t1"])
    quarantine = str(tmp_path / "q")
    jobs.traffic_totals_job(lines, str(tmp_path / "res"), quarantine)
    got = sorted((r.line_no, r.reason) for r in spark.read.parquet(quarantine).collect())
    assert got == [(8, "too_few_fields"), (9, "bad_upload")]


def test_single_sorted_file(spark, tmp_path):
    out = str(tmp_path / "one")
    jobs.clean_records_job(line_table(spark, FIXED), out, single_sorted_file=True)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    phones = [line.split("\t")[0] for line in read_text_files(out)]
    assert phones == sorted(phones) and len(phones) == len(FIXED)


def test_buckets_layout_and_counters(spark, tmp_path):
    out = str(tmp_path / "buckets")
    lines = line_table(spark, FIXED + ["9\t13\ta\tb\tc\td\t1\t1"])
    counters = jobs.traffic_by_prefix_job(lines, out, str(tmp_path / "q"))
    assert counters == jobs.BucketCounters(8, 7, 1, 5)
    by_bucket = {b: [line.split("\t")[0] for line in read_text_files(os.path.join(out, f"bucket={b}"))]
                 for b in range(4)}
    assert by_bucket == {0: ["13700000001"], 1: ["13800000002"], 2: ["13900000003"],
                         3: ["01000000005", "15000000004"]}


def test_lowest_totals_job_writes_three_lines(spark, tmp_path):
    out = str(tmp_path / "low")
    jobs.lowest_totals_job(line_table(spark, TALLY + ["x\t1\t2"]), out, str(tmp_path / "q"))
    assert read_text_files(out) == ["15000000004\t1\t2\t3", "13900000003\t7\t33\t40", "18200000006\t900\t900\t100"]


def test_lowest_totals_from_log_writes_both_outputs(spark, tmp_path):
    totals_out, lowest_out = str(tmp_path / "res"), str(tmp_path / "res02")
    jobs.lowest_totals_from_log_job(line_table(spark, FIXED), totals_out, lowest_out)
    assert len(read_text_files(totals_out)) == 5
    assert read_text_files(lowest_out) == ["15000000004\t1\t2\t3", "01000000005\t-5\t14\t9",
                                           "13900000003\t7\t33\t40"]


def test_copy_lines_keeps_every_line(spark, tmp_path):
    lines = line_table(spark, WORDS + WORDS)
    assert jobs.copy_lines_job(lines, str(tmp_path / "copy")) == 2 * len(WORDS)
    back = sorted(r.value for r in spark.read.text(str(tmp_path / "copy")).collect())
    assert back == sorted(WORDS + WORDS)


def test_upsert_is_idempotent(spark, tmp_path):
    schema = "record_id bigint, upload bigint, arrived string"
    as_time = ["record_id", "upload", "CAST(arrived AS TIMESTAMP) AS arrived"]
    first = spark.createDataFrame([(1, 10, "2026-12-01 00:00:00"), (2, 20, "2026-12-01 00:00:00")], schema).selectExpr(*as_time)
    # Record 2's second delivery is older than the stored one, so it must not replace it.
    later = spark.createDataFrame([(1, 11, "2026-12-01 05:00:00"), (2, 99, "2026-11-30 00:00:00")], schema).selectExpr(*as_time)
    target = str(tmp_path / "table")
    jobs.upsert_records_job(first, target, 0)
    jobs.upsert_records_job(later, target, 1)
    jobs.upsert_records_job(later, target, 1)
    got = sorted((r.record_id, r.upload) for r in jobs.read_current_records(spark, target).collect())
    assert got == [(1, 11), (2, 20)]


def test_guard_allows_unrelated_paths(spark, tmp_path):
    src = tmp_path / "in.parquet"
    line_table(spark, ["a"]).write.parquet(str(src))
    check_output_path(spark.read.parquet(str(src)), str(tmp_path / "elsewhere"))


def test_file_listing_is_recursive_and_skips_hidden(spark, tmp_path):
    from logtally.sources.sinks import file_listing

    (tmp_path / "sub").mkdir()
    (tmp_path / "a.log").write_text("a\n")
    (tmp_path / "sub" / "c.log").write_text("cc\n")
    (tmp_path / "_marker").write_text("x")
    (tmp_path / ".hidden").write_text("x")
    got = sorted((r.path.rsplit("/", 1)[1], r.length) for r in file_listing(spark, str(tmp_path)).collect())
    assert got == [("a.log", 2), ("c.log", 3)]


def test_read_totals_round_trip(spark, tmp_path):
    from logtally.operators import parsing
    from logtally.sources.text import read_totals

    out = str(tmp_path / "res")
    jobs.traffic_totals_job(line_table(spark, FIXED), out)
    back = parsing.parse_totals_lines(read_totals(spark, out)).records
    assert sorted((r.phone, r.total) for r in back.collect()) == [
        ("01000000005", 9), ("13700000001", 330), ("13800000002", 40), ("13900000003", 40), ("15000000004", 3)]


def test_line_numbers_hold_across_splits(spark, tmp_path):
    from logtally.sources.text import numbered_lines

    lines = [f"line {i:04d}" + " x" * (i % 7) for i in range(2000)]
    (tmp_path / "big.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "small.log").write_text("one\r\ntwo\rthree\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = numbered_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        got = {(r.path.rsplit("/", 1)[1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("big.log", i + 1): line for i, line in enumerate(lines)}
    expected.update({("small.log", 1): "one", ("small.log", 2): "two", ("small.log", 3): "three"})
    assert got == expected


def test_rank_job_writes_positions_in_order(spark, tmp_path):
    out = str(tmp_path / "ranked")
    jobs.rank_by_total_job(line_table(spark, FIXED), out)
    assert read_text_files(out) == [
        "15000000004\t1\t2\t3\t1", "01000000005\t-5\t14\t9\t2", "13800000002\t10\t30\t40\t3",
        "13900000003\t7\t33\t40\t4", "13700000001\t110\t220\t330\t5"]


def test_merge_job_recomputes_totals(spark, tmp_path):
    out, quarantine = str(tmp_path / "merged"), str(tmp_path / "q")
    # The first earlier total is deliberately wrong; merging ignores it.
    earlier = line_table(spark, ["13700000001\t1\t1\t999", "x\t1", "19900000000\t5\t5\t10"], path="/t/res")
    jobs.merge_totals_job(earlier, line_table(spark, FIXED[:2]), out, quarantine)
    assert read_text_files(out) == ["13700000001\t101\t201\t302", "13800000002\t5\t15\t20", "19900000000\t5\t5\t10"]
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["too_few_fields"]


def test_typed_table_jobs(spark, tmp_path):
    lines = line_table(spark, FIXED + ["short"])
    jobs.parse_flow_lines_job(lines, str(tmp_path / "flow"), str(tmp_path / "flow-q"))
    assert spark.read.parquet(str(tmp_path / "flow")).count() == len(FIXED)
    assert spark.read.parquet(str(tmp_path / "flow-q")).count() == 1
    jobs.parse_totals_job(line_table(spark, TALLY + ["a\tb"]), str(tmp_path / "tally"), str(tmp_path / "tally-q"))
    assert spark.read.parquet(str(tmp_path / "tally")).count() == len(TALLY)
    from tests.test_fixtures import RAGGED

    jobs.parse_access_lines_job(line_table(spark, RAGGED), str(tmp_path / "acc"), str(tmp_path / "acc-q"))
    assert spark.read.parquet(str(tmp_path / "acc")).count() == len(RAGGED)


def test_dedup_job_keeps_corrections(spark, tmp_path):
    schema = "record_id bigint, upload bigint, arrived string"
    rows = [(1, 10, "2026-12-01 00:00:00"), (1, 10, "2026-12-01 00:00:00"), (1, 12, "2026-12-01 03:00:00"),
            (2, None, "2026-12-01 00:00:00"), (2, None, "2026-12-01 00:00:00")]
    df = spark.createDataFrame(rows, schema)
    jobs.dedup_records_job(df, str(tmp_path / "dedup"))
    got = sorted((r.record_id, r.upload, r.arrived) for r in spark.read.parquet(str(tmp_path / "dedup")).collect())
    assert got == [(1, 10, "2026-12-01 00:00:00"), (1, 12, "2026-12-01 03:00:00"), (2, None, "2026-12-01 00:00:00")]


def test_copy_text_keeps_lines(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "a.log").write_bytes("x  y\r\n\r\n  \r\nétoile\ttab\n".encode("utf-8"))
    assert jobs.copy_text_job(spark, str(src), str(tmp_path / "dst")) == 4
    back = sorted(r.value for r in spark.read.text(str(tmp_path / "dst")).collect())
    assert back == sorted(["x  y", "", "  ", "étoile\ttab"])


def test_raw_log_files_end_to_end(spark, tmp_path):
    raw = tmp_path / "phonedata"
    raw.mkdir()
    (raw / "data-1.log").write_text("\n".join(FIXED[:4]) + "\n", encoding="utf-8")
    (raw / "data-2.log").write_text("\n".join(FIXED[4:]) + "\nbroken line\n", encoding="utf-8")
    lines = jobs.lines_from_text(spark, str(raw))
    out, quarantine = str(tmp_path / "res"), str(tmp_path / "q")
    jobs.traffic_totals_job(lines, out, quarantine)
    assert read_text_files(out) == ["01000000005\t-5\t14\t9", "13700000001\t110\t220\t330",
                                    "13800000002\t10\t30\t40", "13900000003\t7\t33\t40", "15000000004\t1\t2\t3"]
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.path.rsplit("/", 1)[1], r.line_no, r.reason) for r in bad] == [("data-2.log", 4, "too_few_fields")]


def test_guard_knows_what_a_folder_scan_reads(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.range(4).selectExpr("id % 2 AS part", "CAST(id AS STRING) AS line").write.partitionBy("part").text(table)
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "a.log").write_text("x\n")
    plain = spark.read.text(str(tmp_path / "plain"))
    check_output_path(plain, str(tmp_path / "plain" / "result"))
    check_output_path(plain, str(tmp_path / "plainer"))
    for df, path in ((spark.read.text(table), f"{table}/part=1"), (plain, f"{tmp_path}/plain/a.log"), (plain, str(tmp_path)),
                     (plain.groupBy("value").count(), f"file:{tmp_path}/plain/"),
                     (spark.read.option("recursiveFileLookup", "true").text(str(tmp_path / "plain")), f"{tmp_path}/plain/sub")):
        with pytest.raises(OutputOverlapsInput):
            check_output_path(df, path)


def test_access_jobs_write_text_and_quarantine(spark, tmp_path):
    from tests.test_fixtures import RAGGED

    lines = line_table(spark, [*RAGGED, "x\ty"])
    written = {}
    for job in (jobs.access_log_fields_job, jobs.access_log_totals_job, jobs.access_log_report_job):
        out = str(tmp_path / job.__name__)
        job(lines, out)
        written[job] = read_text_files(out)
        assert [r.reason for r in spark.read.parquet(f"{out}-quarantine").collect()] == ["too_few_fields"]
    fields = [line.split("\t") for line in written[jobs.access_log_fields_job]]
    assert len(fields) == len(RAGGED)
    sums = {p: [sum(int(f[i]) for f in fields if f[0] == p) for i in (1, 2)] for p in {f[0] for f in fields}}
    assert written[jobs.access_log_totals_job] == [f"{p}\t{u}\t{d}\t{u + d}" for p, (u, d) in sorted(sums.items())]
    assert written[jobs.access_log_report_job] == [
        f"{p}\t 上传流量:{u}  下载流量:{d}  总数据流量:  {u + d}" for p, (u, d) in sorted(sums.items())]


def test_daily_and_bucket_jobs_write_text_and_quarantine(spark, tmp_path):
    day = 86_400_000
    lines = line_table(spark, [f"{day}\t137001\ta\tb\tc\td\t5\t15", f"{2 * day - 1}\t137001\ta\tb\tc\td\t1\t1",
                               f"{2 * day}\t13\ta\tb\tc\td\t1\t1", "never\t137001\ta\tb\tc\td\t9\t9", "broken"])
    jobs.daily_traffic_job(lines, str(tmp_path / "daily"))
    assert read_text_files(str(tmp_path / "daily")) == ["13\t1970-01-03\t1\t1\t1\t2", "137001\t1970-01-02\t2\t6\t16\t22"]
    assert spark.read.parquet(str(tmp_path / "daily-quarantine")).count() == 1
    jobs.phone_buckets_job(lines, str(tmp_path / "buckets"))
    assert read_text_files(str(tmp_path / "buckets")) == ["137001\t137\t0"]
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "buckets-quarantine")).collect()} == {"short_phone", "too_few_fields"}


def test_single_file_job_orders_phones(spark, tmp_path):
    jobs.totals_single_file_job(line_table(spark, FIXED), str(tmp_path / "one"))
    assert len(glob.glob(str(tmp_path / "one" / "part-*"))) == 1
    assert read_text_files(str(tmp_path / "one"))[0] == "01000000005\t-5\t14\t9"


def test_reconcile_job_compares_both_sides(spark, tmp_path):
    earlier = line_table(spark, ["a\t1\t2\t0", "a\t1\t0\t1", "b\t5\t5\t10", "c\t1\t1\t2", "x\t1"], path="/t/res")
    flow = line_table(spark, ["1\ta\t\t\t\t\t2\t2", "1\tb\t\t\t\t\t5\t6", "1\td\t\t\t\t\t7\t7", "broken"])
    out = str(tmp_path / "compared")
    jobs.reconcile_totals_job(earlier, flow, out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).fillna(-1).collect()) == [
        ("a", 2, 2, 2, 2, "equal"), ("b", 5, 5, 5, 6, "different"), ("c", 1, 1, -1, -1, "missing in log"),
        ("d", -1, -1, 7, 7, "missing in files")]
    assert {r.path for r in spark.read.parquet(f"{out}-quarantine").collect()} == {"/t/res", "/t/a.log"}
