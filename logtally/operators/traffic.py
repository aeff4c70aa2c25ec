"""Per-phone traffic sums, totals, prefix buckets and merges.

Sums are 64-bit.  ``groupBy().agg(sum)`` plans as a partial aggregation in
the scan stage followed by a final one after the shuffle, so a phone that
holds a large share of the lines costs one row per task in the shuffle, not
one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.phones import phone_prefix, prefix_bucket
from logtally.functions.times import utc_day

TOTALS_COLUMNS = ["phone", "upload", "download", "total"]


def with_total(df: DataFrame) -> DataFrame:
    """Add ``total = upload + download`` (placed after summing)."""
    return df.withColumn("total", F.col("upload") + F.col("download"))


def sum_traffic(records: DataFrame, keys: list[str] | str = "phone", count_as: str | None = None) -> DataFrame:
    """Upload and download sums per key, with the total; nulls count as 0."""
    keys = [keys] if isinstance(keys, str) else keys
    aggs = [
        F.coalesce(F.sum("upload"), F.lit(0)).cast("bigint").alias("upload"),
        F.coalesce(F.sum("download"), F.lit(0)).cast("bigint").alias("download"),
    ]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return with_total(records.groupBy(*keys).agg(*aggs))


def traffic_totals(records: DataFrame) -> DataFrame:
    """Per-phone upload, download and total of parsed records."""
    return sum_traffic(records.select("phone", "upload", "download"), "phone").select(*TOTALS_COLUMNS)


def daily_traffic(records: DataFrame) -> DataFrame:
    """Records and traffic per phone and UTC day of report; rows without a report time are left out."""
    dated = records.filter(F.col("report_time").isNotNull()).withColumn("day", utc_day("report_time"))
    return sum_traffic(dated, ["phone", "day"], count_as="records")


def phone_buckets(records: DataFrame) -> DataFrame:
    """Each distinct phone with its prefix and bucket."""
    phones = records.select("phone").distinct()
    return phones.select("phone", phone_prefix("phone").alias("prefix"), prefix_bucket("phone").alias("bucket"))


def merge_totals(*partials: DataFrame) -> DataFrame:
    """Merge partial per-phone totals: sums of upload and download, total recomputed.

    Incoming totals are ignored.  Merging in any grouping or order gives
    the same table, so partial results of separate runs can be combined.
    """
    if not partials:
        raise ValueError("merge_totals needs at least one input")
    union = partials[0].select("phone", "upload", "download")
    for other in partials[1:]:
        union = union.unionByName(other.select("phone", "upload", "download"))
    return traffic_totals(union)


def with_bucket(df: DataFrame, phone_col: str = "phone") -> DataFrame:
    """Add ``bucket`` from the phone's first three characters."""
    return df.withColumn("bucket", prefix_bucket(phone_col))


def bucket_summary(records: DataFrame) -> DataFrame:
    """Distinct phones and traffic sums per prefix bucket.

    Sums are taken per phone first, so the distinct count needs no second
    pass over the lines; the per-phone rows are then rolled up by bucket.
    """
    per_phone = traffic_totals(records)
    return (with_bucket(per_phone).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("phones"),
                 F.sum("upload").cast("bigint").alias("upload"),
                 F.sum("download").cast("bigint").alias("download"))
            .withColumn("total", F.col("upload") + F.col("download")))


def traffic_share_by_prefix(records: DataFrame) -> DataFrame:
    """Distinct phones, traffic and share of all traffic per 3-character prefix.

    The grand total is a scalar subquery over the small per-prefix result,
    planned once and used as a literal: no cross join and no single-task
    window over the data.
    """
    per_phone = traffic_totals(records)
    per_prefix = (per_phone.withColumn("prefix", phone_prefix("phone")).groupBy("prefix")
                  .agg(F.count(F.lit(1)).alias("phones"), F.sum("total").cast("bigint").alias("total")))
    grand = per_prefix.select(F.sum("total")).scalar()
    return per_prefix.withColumn("share", F.try_divide(F.col("total"), grand).cast("double"))


def reconcile_totals(files: DataFrame, log: DataFrame) -> DataFrame:
    """Traffic per phone in earlier totals and in the log, side by side, with the outcome of the comparison.

    ``result`` is ``equal``, ``different``, ``missing in files`` or ``missing
    in log``; a side without the phone has nulls.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return traffic_totals(rows).select("phone", F.col("upload").alias(f"{name}_upload"),
                                           F.col("download").alias(f"{name}_download"))

    same = (F.col("file_upload") == F.col("log_upload")) & (F.col("file_download") == F.col("log_download"))
    result = (F.when(F.col("file_upload").isNull(), "missing in files").when(F.col("log_upload").isNull(), "missing in log")
              .when(same, "equal").otherwise("different"))
    return side(files, "file").join(side(log, "log"), "phone", "full").withColumn("result", result)
