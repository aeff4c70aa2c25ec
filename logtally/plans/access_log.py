"""Queries over the ragged access log (``access_lines``).

Measures are counted from the line's end: with n tab-cut fields, upload is
field n-3 and download field n-2.  Host and category are optional, so the
field count places them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.render import access_report
from logtally.functions.times import utc_day
from logtally.operators import parsing, traffic
from logtally.plans.sql_fragments import ACCESS_VALID
from logtally.sources.tables import read_lines_table

ACCESS_LINES = "access_lines"


def _access(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, ACCESS_LINES)


def access_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Phone, upload and download of each valid access-log line, keyed by position."""
    return parsing.parse_access_lines(
        _access(spark, folder), columns=["path", "line_no", "phone", "upload", "download"]).records


ACCESS_LOG_FIELDS_SQL = f"WITH {ACCESS_VALID.strip()} SELECT path, line_no, phone, upload, download FROM access_valid"


def access_log_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone upload, download and total bytes of the valid access-log lines."""
    parsed = parsing.parse_access_lines(_access(spark, folder), columns=["phone", "upload", "download"])
    return traffic.traffic_totals(parsed.records)


ACCESS_LOG_TOTALS_SQL = f"""
WITH {ACCESS_VALID.strip()}
SELECT phone, CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM access_valid GROUP BY phone
"""


def access_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled report line per phone; numbers are summed before formatting."""
    totals = access_log_totals(spark, folder)
    return totals.select("phone", access_report("upload", "download", "total").alias("report"))


ACCESS_LOG_REPORT_SQL = f"""
WITH {ACCESS_VALID.strip()},
sums AS (SELECT phone, sum(upload) AS u, sum(download) AS d FROM access_valid GROUP BY phone)
SELECT phone, ' 上传流量:' || CAST(u AS BIGINT) || '  下载流量:' || CAST(d AS BIGINT)
              || '  总数据流量:  ' || CAST(u + d AS BIGINT) AS report
FROM sums
"""


def parse_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid access-log lines."""
    return parsing.parse_access_lines(_access(spark, folder)).records


PARSE_ACCESS_LINES_SQL = f"""
WITH {ACCESS_VALID.strip()}
SELECT path, line_no,
       CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(f[1] || '+00' AS TIMESTAMPTZ) END AS report_time,
       phone,
       CASE WHEN n >= 10 THEN nullif(f[5], '') END AS host,
       CASE WHEN n = 11 THEN nullif(f[6], '') END AS category,
       upload, download
FROM access_valid
"""


def validate_access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid access-log lines with the first reason that applies."""
    return parsing.parse_access_lines(_access(spark, folder), columns=["phone"]).quarantine


VALIDATE_ACCESS_LINES_SQL = f"""
WITH {ACCESS_VALID.strip()}
SELECT path, line_no, line,
       CASE WHEN n < 3 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload' ELSE 'bad_download' END AS reason
FROM access_typed WHERE n < 3 OR upload IS NULL OR download IS NULL
"""


def access_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per phone and UTC day of each line's own report time: lines, traffic and the labelled report.

    Lines whose report time does not read as ``yyyy-MM-dd HH:mm:ss`` are
    left out; invalid lines are quarantined as in the whole-log report.
    """
    parsed = parsing.parse_access_lines(_access(spark, folder),
                                        columns=["report_time", "phone", "upload", "download"])
    dated = parsed.records.filter(F.col("report_time").isNotNull()).withColumn("day", utc_day("report_time"))
    daily = traffic.sum_traffic(dated, ["phone", "day"], count_as="records")
    return daily.withColumn("report", access_report("upload", "download", "total"))


ACCESS_DAILY_REPORT_SQL = f"""
WITH {ACCESS_VALID.strip()},
dated AS (
  SELECT phone, upload, download,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(f[1] || '+00' AS TIMESTAMPTZ) END AS report_time
  FROM access_valid
),
daily AS (
  SELECT phone, CAST(timezone('UTC', report_time) AS DATE) AS day, count(*) AS records,
         CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
  FROM dated WHERE report_time IS NOT NULL GROUP BY 1, 2
)
SELECT phone, day, records, upload, download, upload + download AS total,
       ' 上传流量:' || upload || '  下载流量:' || download || '  总数据流量:  ' || (upload + download) AS report
FROM daily
"""
