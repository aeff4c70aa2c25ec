"""Queries on how phone activity and its figures develop over time (``flow_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.times import utc_day
from logtally.operators.concurrency import hourly_peaks
from logtally.operators.records import current_versions
from logtally.operators.sessions import sessions
from logtally.plans.sql_fragments import CURRENT_RECORDS
from logtally.sources.tables import read_table

ACTIVE_MICROS = 30 * 60 * 1_000_000


def _activity(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_versions(read_table(spark, folder, "flow_records"), ["phone", "report_time"])
    return rows.filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull())


def phone_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the phones first active on each day, how many are active again on each later day.

    The window per phone runs over its active days, not its records.
    """
    days = _activity(spark, folder).select("phone", utc_day("report_time").alias("day")).distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("phone")))
    counts = (since.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("phones")))
    size = F.max(F.when(F.col("days_later") == 0, F.col("phones"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("phones") / size)


PHONE_RETENTION_SQL = f"WITH {CURRENT_RECORDS.strip()}" + """,
days AS (
  SELECT DISTINCT phone, CAST(timezone('UTC', report_time) AS DATE) AS day
  FROM current_records WHERE phone IS NOT NULL AND report_time IS NOT NULL
),
firsts AS (SELECT phone, min(day) AS first_day FROM days GROUP BY phone),
sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS phones, count(*) / any_value(n) AS share
FROM days JOIN firsts USING (phone) JOIN sizes USING (first_day) GROUP BY 1, 2
"""


def daily_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's traffic figures changed as late records and corrections arrived, to see when a day is final.

    Each record adds its new version on the date it arrived and takes back
    the version before it, so a day's figures are running sums of changes.
    """
    records = read_table(spark, folder, "flow_records")
    version = F.struct(utc_day("report_time").alias("day"), F.coalesce("upload", F.lit(0)).alias("upload"),
                       F.coalesce("download", F.lit(0)).alias("download"))
    # Within a date only a record's last version matters; the window then holds one row per record and date.
    versions = records.groupBy("record_id", utc_day("arrived").alias("as_of")).agg(F.max_by(version, "arrived").alias("new"))
    earlier = versions.withColumn("old", F.lag("new").over(Window.partitionBy("record_id").orderBy("as_of")))

    def change(of: str, sign: int):
        return F.struct(F.col(f"{of}.day").alias("day"), F.when(F.col(of).isNotNull(), sign).alias("records"),
                        (F.col(f"{of}.upload") * sign).alias("upload"), (F.col(f"{of}.download") * sign).alias("download"))

    figures = ["records", "upload", "download"]
    changes = (earlier.select("as_of", F.inline(F.array(change("new", 1), change("old", -1)))).filter(F.col("day").isNotNull())
               .groupBy("day", "as_of").agg(*[F.sum(c).alias(c) for c in figures])
               .filter((F.col("records") != 0) | (F.col("upload") != 0) | (F.col("download") != 0)))
    so_far = Window.partitionBy("day").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("day", "as_of", *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in figures])


DAILY_TOTAL_REVISIONS_SQL = """
WITH deliveries AS (
  SELECT DISTINCT record_id, arrived, CAST(timezone('UTC', arrived) AS DATE) AS landed,
         CAST(timezone('UTC', report_time) AS DATE) AS day, coalesce(upload, 0) AS upload, coalesce(download, 0) AS download
  FROM flow_records
),
dates AS (SELECT DISTINCT landed AS as_of FROM deliveries),
versions AS (
  SELECT * FROM dates JOIN deliveries ON landed <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, record_id ORDER BY arrived DESC) = 1
),
figures AS (
  SELECT d.day, a.as_of, count(v.record_id) AS records, CAST(coalesce(sum(v.upload), 0) AS BIGINT) AS upload,
         CAST(coalesce(sum(v.download), 0) AS BIGINT) AS download
  FROM (SELECT DISTINCT day FROM deliveries WHERE day IS NOT NULL) d CROSS JOIN dates a
  LEFT JOIN versions v ON v.day = d.day AND v.as_of = a.as_of GROUP BY 1, 2
)
SELECT * FROM figures
QUALIFY (records, upload, download) IS DISTINCT FROM (
  lag(records, 1, 0) OVER (PARTITION BY day ORDER BY as_of), lag(upload, 1, 0) OVER (PARTITION BY day ORDER BY as_of),
  lag(download, 1, 0) OVER (PARTITION BY day ORDER BY as_of))
"""


def peak_active_phones(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of phones active at the same moment in each hour, for planning network capacity.

    A record makes its phone active for 30 minutes.  A phone's overlapping
    records are first joined into one span, so that it counts once.
    """
    spans = sessions(_activity(spark, folder), "phone", "report_time", ACTIVE_MICROS, [])
    return hourly_peaks(spans.select(F.unix_micros("first").alias("start"), (F.unix_micros("last") + ACTIVE_MICROS).alias("end")),
                        "start", "end")


PEAK_ACTIVE_PHONES_SQL = f"WITH {CURRENT_RECORDS.strip()}" + """,
spans AS (
  SELECT DISTINCT phone, report_time AS t, report_time + INTERVAL 30 MINUTE AS until
  FROM current_records WHERE phone IS NOT NULL AND report_time IS NOT NULL
),
moments AS (
  SELECT t AS moment FROM spans
  UNION SELECT timezone('UTC', date_trunc('hour', timezone('UTC', t))) FROM spans
  UNION SELECT timezone('UTC', date_trunc('hour', timezone('UTC', until - INTERVAL 1 MICROSECOND))) FROM spans
),
counts AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', moment))) AS hour, moment, count(DISTINCT phone) AS active
  FROM moments JOIN spans ON t <= moment AND moment < until GROUP BY 1, 2
)
SELECT hour, active AS peak, moment AS peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY active DESC, moment) = 1
"""
