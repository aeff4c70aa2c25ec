"""Laws the results obey: partitioning independence, splits, round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.operators import parsing, traffic
from logtally.plans import notes, totals_files, traffic_log
from logtally.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_do_not_depend_on_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "flow_lines").repartition(13)
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    assert rows(traffic.traffic_totals(parsed.records)) == rows(traffic_log.traffic_totals(spark, sf001))


def test_split_inputs_merge_to_the_whole(spark, sf001):
    lines = read_table(spark, sf001, "flow_lines")
    halves = [lines.filter(F.col("path") < "/phonedata/2026-12-04"), lines.filter(F.col("path") >= "/phonedata/2026-12-04")]
    partials = [traffic.traffic_totals(parsing.parse_flow_lines(h, columns=["phone", "upload", "download"]).records)
                for h in halves]
    assert rows(traffic.merge_totals(*partials)) == rows(traffic_log.traffic_totals(spark, sf001))


def test_buckets_add_up_to_totals(spark, sf001):
    by_bucket = traffic_log.bucket_summary(spark, sf001).agg(F.sum("upload"), F.sum("download")).first()
    per_phone = traffic_log.traffic_by_prefix(spark, sf001).agg(F.sum("upload"), F.sum("download")).first()
    assert tuple(by_bucket) == tuple(per_phone)


def test_valid_and_quarantined_lines_are_all_lines(spark, sf001):
    parsed = parsing.parse_flow_lines(read_table(spark, sf001, "flow_lines"))
    n = read_table(spark, sf001, "flow_lines").select("path", "line_no").distinct().count()
    assert parsed.records.count() + parsed.quarantine.count() == n
    both = parsed.records.select("path", "line_no").union(parsed.quarantine.select("path", "line_no"))
    assert both.distinct().count() == n


def test_tokens_count_to_word_count(spark, sf001):
    grouped = notes.tokenize_lines(spark, sf001).groupBy("word").count()
    assert rows(grouped) == rows(notes.word_count(spark, sf001))


def test_rendered_lines_cut_back_to_totals(spark, sf001):
    rendered = traffic_log.render_totals_tsv(spark, sf001)
    back = rendered.select(F.regexp_extract("line", r"^(.*)\t(-?\d+)\t(-?\d+)\t(-?\d+)$", 1).alias("phone"),
                           *[F.regexp_extract("line", r"^(.*)\t(-?\d+)\t(-?\d+)\t(-?\d+)$", i).cast("bigint")
                             .alias(n) for i, n in [(2, "upload"), (3, "download"), (4, "total")]])
    assert rows(back) == rows(traffic_log.traffic_totals(spark, sf001))


def test_one_per_total_contains_lowest_and_highest(spark, sf001):
    one = set(rows(totals_files.one_per_total(spark, sf001)))
    assert set(rows(totals_files.lowest_totals(spark, sf001))) <= one
    assert set(rows(totals_files.highest_totals(spark, sf001))) <= one


def test_access_report_numbers_equal_totals(spark, sf001):
    from logtally.plans import access_log

    totals = {r.phone: (r.upload, r.download, r.total) for r in access_log.access_log_totals(spark, sf001).collect()}
    for r in access_log.access_log_report(spark, sf001).collect():
        u, d, t = totals[r.phone]
        assert r.report == f" 上传流量:{u}  下载流量:{d}  总数据流量:  {t}"


def test_clean_projection_sorted_holds_the_same_rows(spark, sf001):
    assert rows(traffic_log.clean_records_sorted(spark, sf001)) == rows(traffic_log.clean_records(spark, sf001))
    phones = [r.phone for r in traffic_log.clean_records_sorted(spark, sf001).collect()]
    assert phones == sorted(phones, key=lambda p: p.encode("utf-8"))


def test_both_layouts_agree_on_nine_field_lines(spark):
    from logtally.operators import parsing as p
    from tests.lines import line_table

    # Made-up nine-field lines: positions 6 and 7 are also n-3 and n-2.
    lines = line_table(spark, ["1\tp\ta\tb\tc\td\t5\t7\t200", "2\tq\ta\tb\t\t\t1\t2\t404", "3\tp\tx\ty\tz\tw\t3\t4\t500"])
    fixed = traffic.traffic_totals(p.parse_flow_lines(lines, columns=["phone", "upload", "download"]).records)
    ragged = traffic.traffic_totals(p.parse_access_lines(lines, columns=["phone", "upload", "download"]).records)
    assert rows(fixed) == rows(ragged) == [("p", 8, 11, 19), ("q", 1, 2, 3)]


def test_days_do_not_depend_on_the_session_time_zone(spark, sf001):
    from logtally.plans import records

    utc = rows(records.daily_phone_totals(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = rows(records.daily_phone_totals(spark, sf001))
        access = rows(traffic_log.daily_traffic_from_log(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
    assert access == rows(traffic_log.daily_traffic_from_log(spark, sf001))
