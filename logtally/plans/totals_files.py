"""Queries over earlier per-phone totals files (``tally_lines``).

Each valid line is one row: phone, upload, download and total as written.
Rows are not merged across files, and the written total is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import parsing, ranking, traffic
from logtally.plans.sql_fragments import FLOW_VALID, TALLY_VALID
from logtally.sources.tables import read_lines_table

TALLY_LINES = "tally_lines"
# Tie-break among rows with one total: greatest phone, then upload, then download.
PREFER = ["phone", "upload", "download"]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.parse_totals_lines(read_lines_table(spark, folder, TALLY_LINES)).records


def parse_totals_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid totals lines."""
    return _rows(spark, folder)


PARSE_TOTALS_FILE_SQL = f"WITH {TALLY_VALID.strip()} SELECT * FROM tally_valid"


def one_per_total(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each distinct total: the greatest (phone, upload, download)."""
    return ranking.one_per_value(_rows(spark, folder).drop("path", "line_no"), "total", PREFER)


_PICKED = (
    f"WITH {TALLY_VALID.strip()}, picked AS (SELECT phone, upload, download, total FROM tally_valid "
    "QUALIFY row_number() OVER (PARTITION BY total ORDER BY phone DESC, upload DESC, download DESC) = 1) "
)
ONE_PER_TOTAL_SQL = _PICKED + "SELECT * FROM picked"


def lowest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows for the three lowest distinct totals, one row each."""
    return ranking.extreme_distinct(_rows(spark, folder).drop("path", "line_no"), "total", 3, PREFER)


LOWEST_TOTALS_SQL = _PICKED + "SELECT * FROM picked ORDER BY total LIMIT 3"


def highest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows for the three highest distinct totals: the heaviest users."""
    return ranking.extreme_distinct(_rows(spark, folder).drop("path", "line_no"), "total", 3, PREFER,
                                    ascending=False)


HIGHEST_TOTALS_SQL = _PICKED + "SELECT * FROM picked ORDER BY total DESC LIMIT 3"


def merge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier partial totals merged with fresh totals of the fixed-layout log."""
    earlier = _rows(spark, folder)
    fresh = parsing.parse_flow_lines(read_lines_table(spark, folder, "flow_lines"),
                                     columns=["phone", "upload", "download"]).records
    return traffic.merge_totals(earlier, fresh)


MERGE_TOTALS_SQL = f"""
WITH {TALLY_VALID.strip()}, {FLOW_VALID.strip()},
both_inputs AS (
  SELECT phone, upload, download FROM tally_valid
  UNION ALL SELECT phone, upload, download FROM flow_valid
)
SELECT phone, CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
       CAST(sum(upload) + sum(download) AS BIGINT) AS total
FROM both_inputs GROUP BY phone
"""


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier totals files checked against the totals of the fixed-layout log, phone by phone."""
    fresh = parsing.parse_flow_lines(read_lines_table(spark, folder, "flow_lines"),
                                     columns=["phone", "upload", "download"]).records
    return traffic.reconcile_totals(_rows(spark, folder), fresh)


RECONCILE_TOTALS_SQL = f"""
WITH {TALLY_VALID.strip()}, {FLOW_VALID.strip()},
files AS (SELECT phone, CAST(sum(upload) AS BIGINT) AS file_upload, CAST(sum(download) AS BIGINT) AS file_download
          FROM tally_valid GROUP BY phone),
log AS (SELECT phone, CAST(sum(upload) AS BIGINT) AS log_upload, CAST(sum(download) AS BIGINT) AS log_download
        FROM flow_valid GROUP BY phone)
SELECT phone, file_upload, file_download, log_upload, log_download,
       CASE WHEN file_upload IS NULL THEN 'missing in files' WHEN log_upload IS NULL THEN 'missing in log'
            WHEN file_upload = log_upload AND file_download = log_download THEN 'equal' ELSE 'different' END AS result
FROM files FULL JOIN log USING (phone)
"""
