"""Queries over the fixed-layout traffic log (``flow_lines``).

Each query takes a session and the folder holding the tables, and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.render import tsv_line
from logtally.operators import parsing, ranking, traffic
from logtally.plans.sql_fragments import BUCKET_OF_PHONE, FLOW_TOTALS, FLOW_VALID, FLOW_FIELDS, ascii_long
from logtally.sources.tables import distinct_lines, read_lines_table

FLOW_LINES = "flow_lines"


def _flow(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines_table(spark, folder, FLOW_LINES)


def _totals(spark: SparkSession, folder: str, require_prefix: bool = False) -> DataFrame:
    parsed = parsing.parse_flow_lines(_flow(spark, folder), require_prefix=require_prefix,
                                      columns=["phone", "upload", "download"])
    return traffic.traffic_totals(parsed.records)


# --- traffic totals ---------------------------------------------------------

def traffic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone upload, download and total bytes of the valid log lines."""
    return _totals(spark, folder)


TRAFFIC_TOTALS_SQL = f"WITH {FLOW_TOTALS.strip()} SELECT * FROM flow_totals"


def render_totals_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The per-phone totals as the tab-separated lines the jobs write."""
    return _totals(spark, folder).select(tsv_line("phone", "upload", "download", "total").alias("line"))


RENDER_TOTALS_TSV_SQL = (
    f"WITH {FLOW_TOTALS.strip()} "
    "SELECT phone || chr(9) || upload || chr(9) || download || chr(9) || total AS line FROM flow_totals"
)


def totals_single_file(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the single phone-ordered totals file, with their line numbers."""
    lines = _totals(spark, folder).select(
        "phone", tsv_line("phone", "upload", "download", "total").alias("line"))
    return ranking.with_position(lines, [F.col("phone")], name="line_no").select("line_no", "line")


TOTALS_SINGLE_FILE_SQL = (
    f"WITH {FLOW_TOTALS.strip()} "
    "SELECT CAST(row_number() OVER (ORDER BY phone) AS BIGINT) AS line_no, "
    "phone || chr(9) || upload || chr(9) || download || chr(9) || total AS line FROM flow_totals"
)


def rank_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """All phones ordered by total, smallest first, with their 1-based position."""
    return ranking.with_position(_totals(spark, folder), [F.col("total"), F.col("phone")])


RANK_BY_TOTAL_SQL = (
    f"WITH {FLOW_TOTALS.strip()} "
    "SELECT *, CAST(row_number() OVER (ORDER BY total, phone) AS BIGINT) AS position FROM flow_totals"
)


def lowest_totals_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """One phone (the greatest) for each of the three lowest distinct per-phone totals."""
    return ranking.extreme_distinct(_totals(spark, folder), "total", 3, ["phone"])


LOWEST_TOTALS_FROM_LOG_SQL = (
    f"WITH {FLOW_TOTALS.strip()}, "
    "picked AS (SELECT * FROM flow_totals QUALIFY row_number() OVER (PARTITION BY total ORDER BY phone DESC) = 1) "
    "SELECT * FROM picked ORDER BY total LIMIT 3"
)


# --- raw projections ----------------------------------------------------------

def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Phone, upload and download of every line with at least eight fields, as raw text."""
    return parsing.clean_flow_fields(_flow(spark, folder)).records.select("phone", "upload", "download")


CLEAN_RECORDS_SQL = (
    f"WITH {FLOW_FIELDS.strip()} SELECT f[2] AS phone, f[7] AS upload, f[8] AS download "
    "FROM flow_fields WHERE len(f) >= 8"
)


def clean_records_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """The clean projection in ascending byte order of phone.

    Rows of one phone may come in any order, so the line position breaks
    ties: a phone holding a large share of the lines is then spread over
    several range partitions instead of one.
    """
    rows = parsing.clean_flow_fields(_flow(spark, folder)).records
    return rows.orderBy("phone", "path", "line_no").select("phone", "upload", "download")


CLEAN_RECORDS_SORTED_SQL = CLEAN_RECORDS_SQL + " ORDER BY phone"


# --- parsing and quarantine ----------------------------------------------------

def parse_flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid log lines."""
    return parsing.parse_flow_lines(_flow(spark, folder)).records


PARSE_FLOW_LINES_SQL = f"""
WITH {FLOW_VALID.strip()}
SELECT path, line_no,
       CASE WHEN abs({ascii_long('f[1]')}) <= 9223372036854775 THEN make_timestamptz({ascii_long('f[1]')} * 1000) END
         AS report_time,
       phone, f[3] AS device_mac, f[4] AS client_ip, nullif(f[5], '') AS host, nullif(f[6], '') AS category,
       upload, download,
       CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS status
FROM flow_valid
"""


def validate_flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid log lines with the first reason that applies."""
    return parsing.parse_flow_lines(_flow(spark, folder), columns=["phone"]).quarantine


VALIDATE_FLOW_LINES_SQL = f"""
WITH {FLOW_VALID.strip()}
SELECT path, line_no, line,
       CASE WHEN n < 8 THEN 'too_few_fields' WHEN upload IS NULL THEN 'bad_upload' ELSE 'bad_download' END AS reason
FROM flow_typed WHERE n < 8 OR upload IS NULL OR download IS NULL
"""


# --- prefix buckets ------------------------------------------------------------

def phone_prefix_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct phone of the valid lines with its prefix and bucket."""
    parsed = parsing.parse_flow_lines(_flow(spark, folder), require_prefix=True, dedupe=False,
                                      columns=["phone"])
    return traffic.phone_buckets(parsed.records)


PHONE_PREFIX_BUCKET_SQL = f"""
WITH {FLOW_VALID.strip()}
SELECT DISTINCT phone, substr(phone, 1, 3) AS prefix, {BUCKET_OF_PHONE} AS bucket
FROM flow_valid WHERE length(phone) >= 3
"""


def traffic_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone totals with the phone's prefix bucket (phones of 3+ characters)."""
    return traffic.with_bucket(_totals(spark, folder, require_prefix=True))


TRAFFIC_BY_PREFIX_SQL = f"""
WITH {FLOW_VALID.strip()}
SELECT phone, CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total, {BUCKET_OF_PHONE} AS bucket
FROM flow_valid WHERE length(phone) >= 3 GROUP BY phone
"""


def bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct phones and traffic per prefix bucket."""
    parsed = parsing.parse_flow_lines(_flow(spark, folder), require_prefix=True,
                                      columns=["phone", "upload", "download"])
    return traffic.bucket_summary(parsed.records)


BUCKET_SUMMARY_SQL = f"""
WITH {FLOW_VALID.strip()}
SELECT {BUCKET_OF_PHONE} AS bucket, count(DISTINCT phone) AS phones,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM flow_valid WHERE length(phone) >= 3 GROUP BY 1
"""


def traffic_share_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct phones, traffic and share of all traffic per 3-character prefix."""
    parsed = parsing.parse_flow_lines(_flow(spark, folder), require_prefix=True,
                                      columns=["phone", "upload", "download"])
    return traffic.traffic_share_by_prefix(parsed.records)


TRAFFIC_SHARE_BY_PREFIX_SQL = f"""
WITH {FLOW_VALID.strip()},
per_prefix AS (
  SELECT substr(phone, 1, 3) AS prefix, count(DISTINCT phone) AS phones,
         CAST(sum(upload) + sum(download) AS BIGINT) AS total
  FROM flow_valid WHERE length(phone) >= 3 GROUP BY 1
)
SELECT prefix, phones, total, CAST(total AS DOUBLE) / (SELECT sum(total) FROM per_prefix) AS share FROM per_prefix
"""


def top_phones_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """The three heaviest phones of each prefix bucket."""
    per_phone = traffic.with_bucket(_totals(spark, folder, require_prefix=True))
    top = ranking.top_n_per_group(per_phone, ["bucket"], [F.col("total").desc(), F.col("phone")], 3)
    return top.select("bucket", F.col("rank").cast("int").alias("rank"), "phone", "total")


TOP_PHONES_PER_BUCKET_SQL = f"""
WITH {FLOW_VALID.strip()},
per_phone AS (
  SELECT phone, CAST(sum(upload) + sum(download) AS BIGINT) AS total, {BUCKET_OF_PHONE} AS bucket
  FROM flow_valid WHERE length(phone) >= 3 GROUP BY phone
)
SELECT bucket, CAST(rank AS INTEGER) AS rank, phone, total FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY total DESC, phone) AS rank FROM per_phone
) WHERE rank <= 3
"""


def job_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of the prefix-bucket totals job, computed as aggregations.

    Counting with aggregations (not accumulators) keeps the numbers exact
    under retries and re-executed tasks.  Valid and quarantined lines are
    counted in one pass; the quarantined ones form the group without a phone.
    """
    per_phone = parsing.flow_outcomes(_flow(spark, folder), require_prefix=True).groupBy("phone").agg(
        F.count(F.lit(1)).alias("n"))
    valid = F.col("phone").isNotNull()
    return per_phone.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("input_records"),
        F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).alias("valid_records"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("quarantined_records"),
        F.count("phone").alias("output_groups"))


JOB_METRICS_SQL = f"""
WITH {FLOW_VALID.strip()}
SELECT (SELECT count(*) FROM flow_fields) AS input_records,
       count(*) AS valid_records,
       (SELECT count(*) FROM flow_fields) - count(*) AS quarantined_records,
       count(DISTINCT phone) AS output_groups
FROM flow_valid WHERE length(phone) >= 3
"""


# --- repeats, days and heavy hitters ------------------------------------------------

def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty line texts found at two or more positions, with their file count."""
    lines = _flow(spark, folder).select("path", "line_no", "line").filter(F.col("line") != "")
    # Few texts repeat, so hashes find them first and only those texts are shuffled.
    places = distinct_lines(lines.select("path", "line_no", F.xxhash64("line").alias("_hash")))
    repeated = places.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    lines = lines.join(repeated, F.xxhash64("line") == F.col("_hash"), "left_semi")
    return (distinct_lines(lines)
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files"))
            .filter(F.col("occurrences") >= 2))


DUPLICATE_LINES_REPORT_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM (SELECT DISTINCT path, line_no, line FROM flow_lines)
WHERE line <> '' GROUP BY line HAVING count(*) >= 2
"""


def daily_traffic_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per-phone, per-UTC-day lines and traffic, dated by each line's report time."""
    parsed = parsing.parse_flow_lines(_flow(spark, folder),
                                      columns=["report_time", "phone", "upload", "download"])
    return traffic.daily_traffic(parsed.records)


DAILY_TRAFFIC_FROM_LOG_SQL = f"""
WITH {FLOW_VALID.strip()},
dated AS (
  SELECT phone, upload, download, {ascii_long('f[1]')} AS ms FROM flow_valid
)
SELECT phone, CAST(timezone('UTC', make_timestamptz(ms * 1000)) AS DATE) AS day, count(*) AS records,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM dated WHERE ms IS NOT NULL AND abs(ms) <= 9223372036854775 GROUP BY 1, 2
"""


def heavy_hitter_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Phones holding at least 1% of the valid lines, with their line counts.

    The counts are exact (partial aggregation keeps the shuffle to one row
    per phone and task), which is inside any error bound; the threshold is a
    scalar subquery over the same counts.
    """
    parsed = parsing.parse_flow_lines(_flow(spark, folder), columns=["phone"])
    per_phone = parsed.records.groupBy("phone").agg(F.count(F.lit(1)).alias("est_lines"))
    n = per_phone.select(F.sum("est_lines")).scalar()
    return per_phone.filter(F.col("est_lines") >= n * F.lit(0.01))


HEAVY_HITTER_PHONES_SQL = f"""
WITH {FLOW_VALID.strip()},
per_phone AS (SELECT phone, count(*) AS est_lines FROM flow_valid GROUP BY phone)
SELECT * FROM per_phone WHERE est_lines >= 0.01 * (SELECT sum(est_lines) FROM per_phone)
"""
