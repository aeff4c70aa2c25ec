"""Guards against lost input, lost order and lost lines."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from logtally.__main__ import main
from logtally.functions.times import epoch_millis_to_timestamp
from logtally.sources import sinks


@pytest.mark.parametrize("name", ["with space", "mit-ümlaut", "a%20b", "plain"])
def test_output_over_input_is_refused(spark, tmp_path, name):
    folder = str(tmp_path / name)
    spark.range(3).select(F.col("id").cast("string").alias("line")).write.text(folder)
    lines = spark.read.text(folder)
    for out in (folder, f"file:{folder}", str(tmp_path)):
        with pytest.raises(sinks.OutputOverlapsInput):
            sinks.check_output_path(lines, out)
    sinks.check_output_path(lines, f"{folder}/below")
    sinks.check_output_path(lines, f"{folder}-beside")


def test_single_file_is_sorted_after_rows_come_together(spark, tmp_path):
    rows = spark.range(5000, numPartitions=7).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    sinks.write_tsv_single_file(rows, str(tmp_path / "one"), ["k"])
    files = glob.glob(str(tmp_path / "one" / "part-*"))
    lines = open(files[0]).read().split()
    assert len(files) == 1 and len(lines) == 5000 and lines == sorted(lines)


def test_extreme_report_times_are_null(spark):
    df = spark.createDataFrame([("-9223372036854775808",), ("9223372036854775807",), ("0",)], "t string")
    got = [r[0] is None for r in df.select(epoch_millis_to_timestamp("t")).collect()]
    assert got == [True, True, False]


def test_job_from_the_command_line(spark, tmp_path):
    # Made-up log lines, one of them cut short.
    (tmp_path / "log").write_text("0\t138001\tm\ti\th\tc\t1\t2\t200\nshort\n0\t138001\tm\ti\th\tc\t3\t4\t200\n")
    out = str(tmp_path / "out")
    assert main(["job", "traffic_totals", str(tmp_path / "log"), out]) == 0
    assert "".join(open(f).read() for f in glob.glob(f"{out}/part-*")) == "138001\t4\t6\t10\n"
    assert spark.read.parquet(f"{out}-quarantine").count() == 1
