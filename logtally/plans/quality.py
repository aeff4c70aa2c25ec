"""Data-quality reports over the raw log tables.

* ``quarantine_summary``: how many lines each source table loses to the
  quarantine, by reason, and in how many files, so a bad delivery can be
  traced to its feed; ``quarantine_by_day`` splits that by arrival day.
* ``file_arrival_lag``: per landed file of the fixed-layout log, the span
  of report times its lines carry and how long after the earliest of them
  the file arrived, to spot feeds that fall behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.fields import field, split_fields
from logtally.functions.times import utc_day
from logtally.functions.times import epoch_millis_to_timestamp
from logtally.operators import parsing
from logtally.plans.sql_fragments import ACCESS_VALID, FLOW_VALID, SPLIT_TABS, TALLY_VALID, ascii_long
from logtally.sources.tables import read_lines_table


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines and files per source table and reason."""
    sources = {
        "flow_lines": parsing.parse_flow_lines(read_lines_table(spark, folder, "flow_lines"), columns=["phone"]),
        "access_lines": parsing.parse_access_lines(read_lines_table(spark, folder, "access_lines"), columns=["phone"]),
        "tally_lines": parsing.parse_totals_lines(read_lines_table(spark, folder, "tally_lines")),
    }
    parts = [p.quarantine.select(F.lit(name).alias("source"), "path", "reason") for name, p in sources.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    per_file = union.groupBy("source", "reason", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("source", "reason").agg(F.sum("n").cast("bigint").alias("lines"),
                                                   F.count(F.lit(1)).alias("files"))


QUARANTINE_SUMMARY_SQL = f"""
WITH {FLOW_VALID.strip()}, {ACCESS_VALID.strip()}, {TALLY_VALID.strip()},
bad AS (
  SELECT 'flow_lines' AS source, path,
         CASE WHEN n < 8 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload' ELSE 'bad_download' END AS reason
  FROM flow_typed WHERE n < 8 OR upload IS NULL OR download IS NULL
  UNION ALL
  SELECT 'access_lines', path,
         CASE WHEN n < 3 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload' ELSE 'bad_download' END
  FROM access_typed WHERE n < 3 OR upload IS NULL OR download IS NULL
  UNION ALL
  SELECT 'tally_lines', path,
         CASE WHEN n < 4 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload'
              WHEN download IS NULL THEN 'bad_download' ELSE 'bad_total' END
  FROM tally_typed WHERE n < 4 OR upload IS NULL OR download IS NULL OR total IS NULL
)
SELECT source, reason, count(*) AS lines, count(DISTINCT path) AS files FROM bad GROUP BY 1, 2
"""


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per fixed-layout log file: lines, dated lines, report-time span and arrival delay.

    ``max_delay_seconds`` is how long after its earliest report time the
    file arrived (whole seconds, rounded down).  Repeated loads of a file
    count once; lines whose report time does not parse count as undated.
    """
    lines = read_lines_table(spark, folder, "flow_lines").select(
        "path", "line_no", "arrived",
        epoch_millis_to_timestamp(field(split_fields("line"), 0)).alias("report_time")).distinct()
    per_file = lines.groupBy("path").agg(
        F.max("arrived").alias("arrived"),
        F.count(F.lit(1)).alias("lines"),
        F.count("report_time").alias("dated_lines"),
        F.min("report_time").alias("first_report"),
        F.max("report_time").alias("last_report"),
    )
    delay = F.floor((F.unix_micros("arrived") - F.unix_micros("first_report")) / F.lit(1_000_000))
    return per_file.withColumn("max_delay_seconds", delay.cast("bigint"))


FILE_ARRIVAL_LAG_SQL = f"""
WITH l AS (
  SELECT DISTINCT path, line_no, arrived, ms FROM (
    SELECT path, line_no, arrived, {ascii_long('f[1]')} AS ms FROM (SELECT *, {SPLIT_TABS} AS f FROM flow_lines)
  )
), d AS (
  SELECT path, line_no, arrived,
         CASE WHEN abs(ms) <= 9223372036854775 THEN make_timestamptz(ms * 1000) END AS report_time FROM l
)
SELECT path, max(arrived) AS arrived, count(*) AS lines, count(report_time) AS dated_lines,
       min(report_time) AS first_report, max(report_time) AS last_report,
       CAST(floor((epoch_us(max(arrived)) - epoch_us(min(report_time))) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY path
"""


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines and files per source table, reason and UTC day of arrival.

    Shows when a feed started (or stopped) sending lines the jobs cannot read.
    """
    extra = ["arrived"]
    sources = {
        "flow_lines": parsing.parse_flow_lines(read_lines_table(spark, folder, "flow_lines"), columns=["phone"],
                                               quarantine_extra=extra),
        "access_lines": parsing.parse_access_lines(read_lines_table(spark, folder, "access_lines"),
                                                   columns=["phone"], quarantine_extra=extra),
        "tally_lines": parsing.parse_totals_lines(read_lines_table(spark, folder, "tally_lines"),
                                                  quarantine_extra=extra),
    }
    parts = [p.quarantine.select(F.lit(name).alias("source"), "reason", utc_day("arrived").alias("day"), "path")
             for name, p in sources.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    per_file = union.groupBy("source", "reason", "day", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("source", "reason", "day").agg(F.sum("n").cast("bigint").alias("lines"),
                                                          F.count(F.lit(1)).alias("files"))


QUARANTINE_BY_DAY_SQL = f"""
WITH
bad AS (
  SELECT 'flow_lines' AS source, path, arrived,
         CASE WHEN n < 8 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload' ELSE 'bad_download' END AS reason
  FROM (
    SELECT path, arrived, len(f) AS n, {ascii_long('f[7]')} AS upload, {ascii_long('f[8]')} AS download
    FROM (SELECT path, arrived, {SPLIT_TABS} AS f FROM (SELECT DISTINCT path, line_no, line, arrived FROM flow_lines))
  ) WHERE n < 8 OR upload IS NULL OR download IS NULL
  UNION ALL
  SELECT 'access_lines', path, arrived,
         CASE WHEN n < 3 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload' ELSE 'bad_download' END
  FROM (
    SELECT path, arrived, len(f) AS n,
           CASE WHEN len(f) >= 3 THEN {ascii_long('f[len(f) - 2]')} END AS upload,
           CASE WHEN len(f) >= 3 THEN {ascii_long('f[len(f) - 1]')} END AS download
    FROM (SELECT path, arrived, {SPLIT_TABS} AS f FROM (SELECT DISTINCT path, line_no, line, arrived FROM access_lines))
  ) WHERE n < 3 OR upload IS NULL OR download IS NULL
  UNION ALL
  SELECT 'tally_lines', path, arrived,
         CASE WHEN n < 4 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload'
              WHEN download IS NULL THEN 'bad_download' ELSE 'bad_total' END
  FROM (
    SELECT path, arrived, len(f) AS n, {ascii_long('f[2]')} AS upload, {ascii_long('f[3]')} AS download,
           {ascii_long('f[4]')} AS total
    FROM (SELECT path, arrived, {SPLIT_TABS} AS f FROM tally_lines)
  ) WHERE n < 4 OR upload IS NULL OR download IS NULL OR total IS NULL
)
SELECT source, reason, CAST(timezone('UTC', arrived) AS DATE) AS day, count(*) AS lines,
       count(DISTINCT path) AS files
FROM bad GROUP BY 1, 2, 3
"""
