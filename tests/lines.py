"""Build small line tables in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "path string, line_no bigint, line string, arrived timestamp"


def line_table(spark: SparkSession, lines: list[str], path: str = "/t/a.log") -> DataFrame:
    rows = [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def write_line_table(spark: SparkSession, lines: list[str], folder: str, name: str, path: str = "/t/a.log") -> None:
    line_table(spark, lines, path).selectExpr("*", "TIMESTAMP'2026-12-01 00:00:00' AS arrived") \
        .coalesce(1).write.parquet(f"{folder}/{name}.parquet")
