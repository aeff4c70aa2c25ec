"""Queries over the gateway traffic records (``flow_records``).

Most reports read the current version of each record (its latest
delivery).  Each query asks :func:`current_versions` only for the columns
it uses, so the per-record shuffle stays narrow.  Reports with a distinct
audience count group twice, first by (key, phone) and then by key, which
keeps a very active phone to one shuffled row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.functions.phones import has_full_prefix, prefix_bucket, tidy_phone
from logtally.functions.times import utc_day, utc_hour
from logtally.operators import ranking
from logtally.operators.graph import connected_components
from logtally.operators.segments import usage_segments as kmeans_segments
from logtally.operators.sessions import sessions
from logtally.operators.periods import value_periods
from logtally.operators.records import (
    current_versions,
    drop_repeated_deliveries,
    fill_with_usual,
    first_deliveries,
    hash_sample,
)
from logtally.operators.similar_sets import most_similar
from logtally.plans.sql_fragments import CURRENT_RECORDS
from logtally.sources.tables import read_table

FLOW_RECORDS = "flow_records"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FLOW_RECORDS)


def _current(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return current_versions(_records(spark, folder), columns)


def _sums() -> list:
    return [F.coalesce(F.sum("upload"), F.lit(0)).cast("bigint").alias("upload"),
            F.coalesce(F.sum("download"), F.lit(0)).cast("bigint").alias("download")]


def _with_total(df: DataFrame) -> DataFrame:
    return df.withColumn("total", F.col("upload") + F.col("download"))


def _audience_report(rows: DataFrame, key: str) -> DataFrame:
    """Records, distinct non-null phones and traffic per ``key``."""
    per_phone = rows.groupBy(key, "phone").agg(F.count(F.lit(1)).alias("n"), *_sums())
    return per_phone.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count("phone").alias("phones"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )


_C = f"WITH {CURRENT_RECORDS.strip()} "
_SUMS_SQL = ("CAST(coalesce(sum(upload), 0) AS BIGINT) AS upload, "
             "CAST(coalesce(sum(download), 0) AS BIGINT) AS download")
_TOTAL_SQL = "CAST(coalesce(sum(upload), 0) + coalesce(sum(download), 0) AS BIGINT) AS total"


# --- versions ------------------------------------------------------------------------

def dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct delivery once; corrections stay as rows of their own."""
    return drop_repeated_deliveries(_records(spark, folder))


DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM flow_records"


def upsert_latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every record: its latest delivery, all columns as delivered."""
    return current_versions(_records(spark, folder))


UPSERT_LATEST_RECORDS_SQL = _C + "SELECT * FROM current_records"


# --- per phone -----------------------------------------------------------------------

def record_traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone: current records and traffic."""
    rows = _current(spark, folder, ["phone", "upload", "download"]).filter(F.col("phone").isNotNull())
    return _with_total(rows.groupBy("phone").agg(F.count(F.lit(1)).alias("records"), *_sums()))


RECORD_TRAFFIC_TOTALS_SQL = _C + (
    f"SELECT phone, count(*) AS records, {_SUMS_SQL}, {_TOTAL_SQL} "
    "FROM current_records WHERE phone IS NOT NULL GROUP BY phone"
)


def daily_phone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone and UTC day: current records and traffic."""
    rows = (_current(spark, folder, ["phone", "report_time", "upload", "download"])
            .filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull())
            .withColumn("day", utc_day("report_time")))
    return _with_total(rows.groupBy("phone", "day").agg(F.count(F.lit(1)).alias("records"), *_sums()))


DAILY_PHONE_TOTALS_SQL = _C + (
    f"SELECT phone, CAST(timezone('UTC', report_time) AS DATE) AS day, count(*) AS records, {_SUMS_SQL}, "
    f"{_TOTAL_SQL} FROM current_records WHERE phone IS NOT NULL AND report_time IS NOT NULL GROUP BY 1, 2"
)


def heaviest_phones(spark: SparkSession, folder: str) -> DataFrame:
    """The ten phones with the most traffic, ties by phone."""
    totals = record_traffic_totals(spark, folder)
    top = ranking.top_n(totals, [F.col("total").desc(), F.col("phone").asc()], 10)
    return top.select(F.col("rank").cast("int").alias("rank"), "phone", "total")


HEAVIEST_PHONES_SQL = _C + (
    f", t AS (SELECT phone, {_TOTAL_SQL} FROM current_records WHERE phone IS NOT NULL GROUP BY phone) "
    "SELECT CAST(row_number() OVER (ORDER BY total DESC, phone) AS INTEGER) AS rank, phone, total "
    "FROM t ORDER BY total DESC, phone LIMIT 10"
)


def phone_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone: first and last report time, records and active UTC days."""
    rows = (_current(spark, folder, ["phone", "report_time"])
            .filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull())
            .withColumn("day", utc_day("report_time")))
    per_day = rows.groupBy("phone", "day").agg(F.min("report_time").alias("first"),
                                               F.max("report_time").alias("last"),
                                               F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("phone").agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                                        F.sum("n").cast("bigint").alias("records"),
                                        F.count(F.lit(1)).alias("active_days"))


PHONE_ACTIVITY_SPAN_SQL = _C + (
    "SELECT phone, min(report_time) AS first_seen, max(report_time) AS last_seen, count(*) AS records, "
    "count(DISTINCT CAST(timezone('UTC', report_time) AS DATE)) AS active_days "
    "FROM current_records WHERE phone IS NOT NULL AND report_time IS NOT NULL GROUP BY phone"
)


def phone_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone over all deliveries: distinct devices and distinct records.

    The two distinct counts are separate grouped aggregations joined on
    phone; that shuffles each (phone, id) pair once instead of expanding
    every row for both counts.
    """
    rows = _records(spark, folder).select("phone", "device_mac", "record_id").filter(F.col("phone").isNotNull())
    recs = (rows.select("phone", "record_id").distinct()
            .groupBy("phone").agg(F.count(F.lit(1)).alias("records")))
    devs = (rows.filter(F.col("device_mac").isNotNull()).select("phone", "device_mac").distinct()
            .groupBy("phone").agg(F.count(F.lit(1)).alias("devices")))
    return (recs.join(devs, "phone", "left")
            .select("phone", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"), "records"))


PHONE_DEVICE_COUNTS_SQL = (
    "SELECT phone, count(DISTINCT device_mac) AS devices, count(DISTINCT record_id) AS records "
    "FROM flow_records WHERE phone IS NOT NULL GROUP BY phone"
)


def heavy_phones_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Phones holding at least 1% of all current records, with their share."""
    current = _current(spark, folder, ["phone"])
    per_phone = current.groupBy("phone").agg(F.count(F.lit(1)).alias("records"))
    n = per_phone.select(F.sum("records")).scalar()
    return (per_phone.filter(F.col("phone").isNotNull() & (F.col("records") >= n * F.lit(0.01)))
            .withColumn("share", F.try_divide(F.col("records"), n).cast("double")))


HEAVY_PHONES_EXACT_SQL = _C + (
    ", n AS (SELECT count(*) AS n FROM current_records) "
    "SELECT phone, count(*) AS records, count(*) / (SELECT n FROM n) AS share FROM current_records "
    "WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 0.01 * (SELECT n FROM n)"
)


def normalized_phone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per tidied phone: original spellings, records and traffic.

    Records are summed per original spelling first; the Python tidy-up
    then runs once per distinct spelling, not once per record.
    """
    rows = _current(spark, folder, ["phone", "upload", "download"]).filter(F.col("phone").isNotNull())
    per_spelling = rows.groupBy("phone").agg(F.count(F.lit(1)).alias("records"), *_sums())
    # The filter stays above a one-row generator; pushed below a projection, it would tidy each spelling again.
    tidied = per_spelling.select("records", "upload", "download", F.explode(F.array(tidy_phone("phone"))).alias("phone"))
    tidied = tidied.filter(F.col("phone") != "")
    return _with_total(tidied.groupBy("phone").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    ))


def cumulative_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone and day: the day's traffic and the running total up to that day."""
    rows = (_current(spark, folder, ["phone", "report_time", "upload", "download"])
            .filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull()))
    traffic = F.coalesce(F.col("upload"), F.lit(0)) + F.coalesce(F.col("download"), F.lit(0))
    daily = (rows.groupBy("phone", utc_day("report_time").alias("day"))
             .agg(F.sum(traffic).cast("bigint").alias("daily_total")))
    w = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("daily_total").over(w).cast("bigint"))


CUMULATIVE_DAILY_TOTALS_SQL = _C + (
    ", d AS (SELECT phone, CAST(timezone('UTC', report_time) AS DATE) AS day, "
    "CAST(sum(coalesce(upload, 0) + coalesce(download, 0)) AS BIGINT) AS daily_total "
    "FROM current_records WHERE phone IS NOT NULL AND report_time IS NOT NULL GROUP BY 1, 2) "
    "SELECT *, CAST(sum(daily_total) OVER (PARTITION BY phone ORDER BY day) AS BIGINT) AS running_total FROM d"
)


# --- per time, host, category, status ------------------------------------------------

def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: current records, distinct phones and traffic."""
    rows = (_current(spark, folder, ["report_time", "phone", "upload", "download"])
            .filter(F.col("report_time").isNotNull()).withColumn("hour", utc_hour("report_time")))
    return _audience_report(rows, "hour").select("hour", "records", "phones", "upload", "download")


HOURLY_TRAFFIC_SQL = _C + (
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', report_time))) AS hour, count(*) AS records, "
    "count(DISTINCT phone) AS phones, "
    f"{_SUMS_SQL} FROM current_records WHERE report_time IS NOT NULL GROUP BY 1"
)


def host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: current records, distinct phones and traffic."""
    rows = _current(spark, folder, ["host", "phone", "upload", "download"]).filter(F.col("host").isNotNull())
    return _with_total(_audience_report(rows, "host"))


HOST_TRAFFIC_SQL = _C + (
    f"SELECT host, count(*) AS records, count(DISTINCT phone) AS phones, {_SUMS_SQL}, {_TOTAL_SQL} "
    "FROM current_records WHERE host IS NOT NULL GROUP BY host"
)


def category_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per category (null is a group): current records, distinct phones and traffic."""
    rows = _current(spark, folder, ["category", "phone", "upload", "download"])
    return _with_total(_audience_report(rows, "category"))


CATEGORY_TRAFFIC_SQL = _C + (
    f"SELECT category, count(*) AS records, count(DISTINCT phone) AS phones, {_SUMS_SQL}, {_TOTAL_SQL} "
    "FROM current_records GROUP BY category"
)


def status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per HTTP status (null is a group): records, share of all records, traffic."""
    rows = _current(spark, folder, ["status", "upload", "download"])
    per_status = rows.groupBy("status").agg(F.count(F.lit(1)).alias("records"), *_sums())
    n = per_status.select(F.sum("records")).scalar()
    return per_status.select("status", "records", F.try_divide(F.col("records"), n).cast("double").alias("share"),
                             "upload", "download")


STATUS_SUMMARY_SQL = _C + (
    f"SELECT status, count(*) AS records, count(*) / (SELECT count(*) FROM current_records) AS share, {_SUMS_SQL} "
    "FROM current_records GROUP BY status"
)


def host_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: records with a status, errors (status >= 400) and their rate."""
    rows = (_current(spark, folder, ["host", "status"])
            .filter(F.col("host").isNotNull() & F.col("status").isNotNull()))
    return (rows.groupBy("host").agg(F.count(F.lit(1)).alias("records"),
                                     F.count_if(F.col("status") >= 400).alias("errors"))
            .withColumn("error_rate", F.try_divide(F.col("errors"), F.col("records")).cast("double")))


HOST_ERROR_RATES_SQL = _C + (
    "SELECT host, count(*) AS records, count(*) FILTER (WHERE status >= 400) AS errors, "
    "(count(*) FILTER (WHERE status >= 400)) / count(*) AS error_rate "
    "FROM current_records WHERE host IS NOT NULL AND status IS NOT NULL GROUP BY host"
)


def top_hosts_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five hosts with the most traffic in each category."""
    rows = (_current(spark, folder, ["category", "host", "upload", "download"])
            .filter(F.col("category").isNotNull() & F.col("host").isNotNull()))
    traffic = F.coalesce(F.col("upload"), F.lit(0)) + F.coalesce(F.col("download"), F.lit(0))
    per_host = rows.groupBy("category", "host").agg(F.sum(traffic).cast("bigint").alias("total"))
    top = ranking.top_n_per_group(per_host, ["category"], [F.col("total").desc(), F.col("host").asc()], 5)
    return top.select("category", F.col("rank").cast("int").alias("rank"), "host", "total")


TOP_HOSTS_PER_CATEGORY_SQL = _C + (
    ", h AS (SELECT category, host, CAST(sum(coalesce(upload, 0) + coalesce(download, 0)) AS BIGINT) AS total "
    "FROM current_records WHERE category IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2) "
    "SELECT category, CAST(rank AS INTEGER) AS rank, host, total FROM ("
    "SELECT *, row_number() OVER (PARTITION BY category ORDER BY total DESC, host) AS rank FROM h) WHERE rank <= 5"
)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: records, and the share whose first delivery came over an hour late."""
    first = first_deliveries(_records(spark, folder), ["report_time", "arrived"]).filter(
        F.col("report_time").isNotNull())
    late = F.col("arrived") > F.col("report_time") + F.expr("INTERVAL 1 HOUR")
    return (first.groupBy(utc_day("report_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"))
            .withColumn("late_share", F.try_divide(F.col("late_records"), F.col("records")).cast("double")))


LATE_RECORDS_SQL = """
WITH first AS (
  SELECT * FROM (SELECT DISTINCT * FROM flow_records)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived) = 1
)
SELECT CAST(timezone('UTC', report_time) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE arrived > report_time + INTERVAL 1 HOUR) AS late_records,
       (count(*) FILTER (WHERE arrived > report_time + INTERVAL 1 HOUR)) / count(*) AS late_share
FROM first WHERE report_time IS NOT NULL GROUP BY 1
"""


# --- estimates ---------------------------------------------------------------------------

def approx_distinct_phones_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct phones per UTC day (HyperLogLog++, 1% relative standard error).

    Distinct counts ignore repeats and corrections, so no per-record
    shuffle is needed: the sketches are built in the scan stage and merged.
    """
    rows = _records(spark, folder).filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull())
    return rows.groupBy(utc_day("report_time").alias("day")).agg(
        F.approx_count_distinct("phone", 0.01).cast("double").alias("phones_estimate"))


def traffic_quantiles_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-record traffic per prefix bucket.

    ``percentile_approx`` keeps a mergeable sketch per task; an accuracy of
    10,000 bounds the rank error by n/10,000.
    """
    rows = (_current(spark, folder, ["phone", "upload", "download"])
            .filter(F.col("upload").isNotNull() & F.col("download").isNotNull() & has_full_prefix("phone")))
    q = F.percentile_approx(F.col("upload") + F.col("download"), [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy(prefix_bucket("phone").alias("bucket")).agg(q.alias("q"))
            .select("bucket", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sampled_category_traffic(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Records and traffic per category estimated from a 1% record sample.

    The sample is drawn on ``record_id`` before the current-version shuffle,
    so only the sampled records are shuffled.
    """
    sampled = hash_sample(_records(spark, folder).select("record_id", "category", "upload", "download", "arrived"),
                          fraction, seed)
    rows = current_versions(sampled, ["category", "upload", "download"])
    traffic = F.coalesce(F.col("upload"), F.lit(0)) + F.coalesce(F.col("download"), F.lit(0))
    return (rows.groupBy("category").agg(F.count(F.lit(1)).alias("sampled"), F.sum(traffic).alias("_t"))
            .select("category", "sampled", (F.col("sampled") / F.lit(fraction)).cast("double").alias("est_records"),
                    (F.col("_t") / F.lit(fraction)).cast("double").alias("est_total")))


# --- phone groups and segments -------------------------------------------------------------

def phone_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone spelling with the smallest phone of the group it shares devices with."""
    rows = (_records(spark, folder).select("phone", "device_mac")
            .filter(F.col("device_mac").isNotNull() & has_full_prefix("phone")))
    groups = connected_components(rows, "phone", "device_mac")
    return groups.select("phone", F.col("component").alias("group_phone"))


PHONE_VARIANT_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT phone, device_mac FROM flow_records WHERE device_mac IS NOT NULL AND length(phone) >= 3
),
pp AS (SELECT DISTINCT a.phone AS p, b.phone AS q FROM e a JOIN e b USING (device_mac)),
reach(p, q) AS (
  SELECT p, q FROM pp
  UNION
  SELECT reach.p, pp.q FROM reach JOIN pp ON reach.q = pp.p
)
SELECT p AS phone, min(q) AS group_phone FROM reach GROUP BY p
"""


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Phones clustered into four usage segments (0 = lightest) by their traffic totals."""
    totals = record_traffic_totals(spark, folder)
    return kmeans_segments(totals).select("phone", "segment", "records", "upload", "download", "total")


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def usage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Usage sessions per phone from the current records: runs with gaps of at most 30 minutes.

    A session ends 30 minutes after its last record.  Built block by block
    and stitched, so a very active phone is not left to one task.
    """
    rows = (_current(spark, folder, ["phone", "report_time", "upload", "download"])
            .filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull())
            .select("phone", "report_time",
                    F.coalesce("upload", F.lit(0)).alias("upload"), F.coalesce("download", F.lit(0)).alias("download")))
    found = sessions(rows, "phone", "report_time", SESSION_GAP_MICROS, ["upload", "download"])
    return found.select("phone", F.col("first").alias("session_start"),
                        (F.col("last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
                        "records", "upload", "download")


USAGE_SESSIONS_SQL = _C + """,
kept AS (SELECT * FROM current_records WHERE phone IS NOT NULL AND report_time IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN report_time - lag(report_time) OVER (PARTITION BY phone ORDER BY report_time)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS brk
  FROM kept
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY phone ORDER BY report_time ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT phone, min(report_time) AS session_start, max(report_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS records, CAST(sum(coalesce(upload, 0)) AS BIGINT) AS upload,
       CAST(sum(coalesce(download, 0)) AS BIGINT) AS download
FROM numbered GROUP BY phone, sid
"""


# --- audiences, devices and repairs ------------------------------------------------------------

def related_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """For each host, the five other hosts whose audience is most like its own."""
    visits = _current(spark, folder, ["host", "phone"]).filter(F.col("host").isNotNull() & F.col("phone").isNotNull())
    found = most_similar(visits, "host", "phone", 5)
    return found.select("host", "rank", F.col("other").alias("related_host"), F.col("shared").alias("shared_phones"), "similarity")


RELATED_HOSTS_SQL = _C + """,
visits AS (SELECT DISTINCT host, phone FROM current_records WHERE host IS NOT NULL AND phone IS NOT NULL),
sizes AS (SELECT host, count(*) AS n FROM visits GROUP BY host),
shared AS (
  SELECT a.host, b.host AS related_host, count(*) AS shared_phones
  FROM visits a JOIN visits b ON a.phone = b.phone AND a.host <> b.host GROUP BY 1, 2
),
scored AS (
  SELECT s.*, shared_phones / (a.n + b.n - shared_phones) AS similarity
  FROM shared s JOIN sizes a USING (host) JOIN sizes b ON b.host = s.related_host
)
SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY similarity DESC, related_host) AS INTEGER) AS rank,
       related_host, shared_phones, similarity
FROM scored QUALIFY row_number() OVER (PARTITION BY host ORDER BY similarity DESC, related_host) <= 5
"""


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    """The devices that each phone was used in, as dated periods, to trace SIM cards that change devices."""
    rows = (_current(spark, folder, ["phone", "report_time", "device_mac"])
            .filter(F.col("phone").isNotNull() & F.col("report_time").isNotNull() & F.col("device_mac").isNotNull()))
    # Of records with one time, the one with the greatest id counts.
    single = rows.groupBy("phone", "report_time").agg(F.max_by("device_mac", "record_id").alias("device_mac"))
    return value_periods(single, "phone", "report_time", "device_mac")


DEVICE_HISTORY_SQL = _C + """,
single AS (
  SELECT phone, report_time, device_mac FROM current_records
  WHERE phone IS NOT NULL AND report_time IS NOT NULL AND device_mac IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone, report_time ORDER BY record_id DESC) = 1
),
starts AS (
  SELECT * FROM single
  QUALIFY lag(device_mac) OVER (PARTITION BY phone ORDER BY report_time) IS DISTINCT FROM device_mac
)
SELECT phone, report_time AS valid_from, lead(report_time) OVER (PARTITION BY phone ORDER BY report_time) AS valid_to,
       device_mac
FROM starts
"""


def fill_missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with a missing site category replaced by the one their host usually has."""
    return fill_with_usual(_current(spark, folder, ["host", "category"]), "host", "category")


FILL_MISSING_CATEGORIES_SQL = _C + """,
usual AS (
  SELECT host, category AS usual FROM current_records WHERE host IS NOT NULL AND category IS NOT NULL
  GROUP BY host, category QUALIFY row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, category) = 1
)
SELECT record_id, host, coalesce(category, usual) AS category, category IS NULL AND usual IS NOT NULL AS filled
FROM current_records LEFT JOIN usual USING (host)
"""
