"""Physical plans: partial aggregation, pruning, pushdown, top-k, no Python in hot paths."""

from __future__ import annotations

import re

from logtally.plans import notes, records, totals_files, traffic_log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", text) or re.findall(r"(struct<[^>]*>)", text)


def test_totals_aggregate_partially_and_stay_in_the_jvm(spark, sf0001):
    p = plan(traffic_log.traffic_totals(spark, sf0001))
    assert "partial_sum" in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    assert "arrived" not in " ".join(read_schemas(p))


def test_lowest_totals_use_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(totals_files.lowest_totals(spark, sf0001))
    assert "TakeOrderedAndProject" in plan(notes.top_words(spark, sf0001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    p = plan(traffic_log.top_phones_per_bucket(spark, sf0001))
    assert "WindowGroupLimit" in p and "Partial" in p
    p = plan(records.top_hosts_per_category(spark, sf0001))
    assert "WindowGroupLimit" in p


def test_folder_filter_is_pushed_to_the_scan(spark, sf0001):
    p = plan(notes.word_count_dir(spark, sf0001))
    assert "StringStartsWith(path,/wordcount/)" in p


def test_record_reports_read_only_their_columns(spark, sf0001):
    p = plan(records.record_traffic_totals(spark, sf0001))
    schema = " ".join(read_schemas(p))
    for unused in ("host", "category", "client_ip", "device_mac", "status"):
        assert unused not in schema


def test_sampling_happens_before_the_record_shuffle(spark, sf0001):
    p = plan(records.sampled_category_traffic(spark, sf0001))
    exchange = p.index("Exchange hashpartitioning(record_id")
    assert "xxhash64" in p[exchange:]


def test_distinct_audience_counts_do_not_expand(spark, sf0001):
    assert "Expand" not in plan(records.host_traffic(spark, sf0001))
    assert "Expand" not in plan(records.phone_device_counts(spark, sf0001))


def test_each_spelling_is_tidied_once(spark, sf0001):
    initial = plan(records.normalized_phone_totals(spark, sf0001)).split("Initial Plan")[-1]
    assert len(re.findall(r"ArrowEvalPython", initial)) == 1


def test_spread_only_touches_under_partitioned_scans(spark, tmp_path):
    from logtally.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    many = str(tmp_path / "many")
    spark.range(0, 10_000).repartition(cores * 2).write.parquet(many)
    wide = spark.read.parquet(many)
    assert spread(wide) is wide
    one = str(tmp_path / "one")
    spark.range(0, 100).coalesce(1).write.parquet(one)
    narrow = spread(spark.read.parquet(one))
    assert "RoundRobinPartitioning" in plan(narrow)
    assert narrow.rdd.getNumPartitions() == cores
