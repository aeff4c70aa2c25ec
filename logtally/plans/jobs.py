"""End-to-end batch jobs: read lines, quarantine bad ones, write results.

The query functions in this package return DataFrames; the jobs here add
what an operational run needs around them:

* invalid lines go to a quarantine table (Parquet) with path, line number,
  the line and the reason, instead of failing the run;
* results are written as tab-separated text, replacing earlier output,
  after checking that the output path holds none of the input files;
* sorted and bucketed layouts, single files, and counters.

Inputs are line tables (``path``, ``line_no``, ``line``); use
:func:`lines_from_text` to build one from raw text files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import parsing, ranking, traffic, words
from logtally.operators.parsing import tokens
from logtally.functions.render import access_report
from logtally.operators.records import current_versions, drop_repeated_deliveries
from logtally.operators.search_index import write_index
from logtally.session import checkpoint_dir
from logtally.sources import sinks
from logtally.sources.text import numbered_lines, read_lines, read_totals
from logtally.streaming.changelog import append_batch, read_batches, write_latest


def lines_from_text(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Raw text files as a line table: path, 1-based line_no and line.

    Lines end at LF, CRLF or CR; a final line ending does not make an extra
    empty line.  Files are read in parallel splits (see
    :func:`logtally.sources.text.numbered_lines`).
    """
    return numbered_lines(spark, path, recursive)


def _write_quarantine(quarantine: DataFrame, path: str | None, output: str) -> str:
    """Write bad lines to ``path``, by default beside ``output``; returns the path."""
    path = path or f"{output.rstrip('/')}-quarantine"
    sinks.check_output_path(quarantine, path)
    quarantine.write.mode(sinks.OVERWRITE).parquet(path)
    return path


def _write_table(rows: DataFrame, path: str) -> None:
    sinks.check_output_path(rows, path)
    rows.write.mode(sinks.OVERWRITE).parquet(path)


# --- word counts ---------------------------------------------------------------------

def word_count_job(lines: DataFrame, output: str) -> None:
    """Word counts written as ``word<TAB>count`` lines in byte order of word."""
    counts = words.word_count(tokens(lines.select("line")))
    sinks.write_tsv(counts, output, ["word", "count"], order_by=["word"])


def word_count_dir_job(spark: SparkSession, input_dir: str, output: str) -> None:
    """Word counts over the text files directly in ``input_dir``; fails if ``output`` exists.

    The output folder may lie inside the input folder: a folder scan skips
    subfolders, so a later run does not read earlier results.
    """
    lines = read_lines(spark, input_dir).select(F.col("value").alias("line"))
    counts = words.word_count(tokens(lines))
    sinks.write_tsv(counts, output, ["word", "count"], mode=sinks.ERROR_IF_EXISTS, order_by=["word"])


# --- traffic totals ---------------------------------------------------------------------

def traffic_totals_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Per-phone totals written as ``phone upload download total`` lines, ordered by phone."""
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    totals = traffic.traffic_totals(parsed.records)
    sinks.check_output_path(lines, output)
    sinks.write_tsv(totals, output, traffic.TOTALS_COLUMNS, order_by=["phone"])


def totals_single_file_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Per-phone totals as exactly one text file ordered by phone bytes."""
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    sinks.check_output_path(lines, output)
    sinks.write_tsv_single_file(traffic.traffic_totals(parsed.records), output, ["phone"],
                                traffic.TOTALS_COLUMNS)


def rank_by_total_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """All phones written in ascending order of total (ties by phone), with their position."""
    parsed = parsing.parse_flow_lines(lines, columns=["phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    ranked = ranking.with_position(traffic.traffic_totals(parsed.records), [F.col("total"), F.col("phone")])
    sinks.check_output_path(lines, output)
    sinks.write_tsv(ranked, output, [*traffic.TOTALS_COLUMNS, "position"], order_by=["position"])


def clean_records_job(lines: DataFrame, output: str, quarantine: str | None = None,
                      single_sorted_file: bool = False) -> None:
    """Raw phone, upload and download of each line with 8+ fields; no shuffle unless sorted."""
    parsed = parsing.clean_flow_fields(lines)
    _write_quarantine(parsed.quarantine, quarantine, output)
    sinks.check_output_path(lines, output)
    columns = ["phone", "upload", "download"]
    if single_sorted_file:
        # Ties on phone are broken by position, so a busy phone spans several ranges.
        sinks.write_tsv_single_file(parsed.records, output, ["phone", "path", "line_no"], columns)
    else:
        sinks.write_tsv(parsed.records, output, columns)


def access_log_report_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """``phone<TAB>report`` lines of the labelled access report, ordered by phone."""
    parsed = parsing.parse_access_lines(lines, columns=["phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    report = traffic.traffic_totals(parsed.records).select(
        "phone", access_report("upload", "download", "total").alias("report"))
    sinks.check_output_path(lines, output)
    sinks.write_tsv(report, output, ["phone", "report"], order_by=["phone"])


def access_log_fields_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Phone, upload and download of each valid access-log line, as text."""
    parsed = parsing.parse_access_lines(lines, columns=["path", "line_no", "phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    sinks.write_tsv(parsed.records, output, ["phone", "upload", "download"])


def access_log_totals_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Per-phone totals of the access log written as ``phone upload download total`` lines, ordered by phone."""
    parsed = parsing.parse_access_lines(lines, columns=["phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    sinks.write_tsv(traffic.traffic_totals(parsed.records), output, traffic.TOTALS_COLUMNS, order_by=["phone"])


def daily_traffic_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """``phone day records upload download total`` lines of the fixed-layout log, ordered by phone and UTC day.

    Valid lines whose report time cannot be read belong to no day.
    """
    parsed = parsing.parse_flow_lines(lines, columns=["report_time", "phone", "upload", "download"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    sinks.write_tsv(traffic.daily_traffic(parsed.records), output, order_by=["phone", "day"])


def phone_buckets_job(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """``phone prefix bucket`` lines of the distinct phones of the fixed-layout log, ordered by phone."""
    parsed = parsing.parse_flow_lines(lines, require_prefix=True, columns=["phone"])
    _write_quarantine(parsed.quarantine, quarantine, output)
    sinks.write_tsv(traffic.phone_buckets(parsed.records), output, order_by=["phone"])


@dataclass(frozen=True)
class BucketCounters:
    input_records: int
    valid_records: int
    quarantined_records: int
    output_groups: int


def traffic_by_prefix_job(lines: DataFrame, output: str, quarantine: str | None = None) -> BucketCounters:
    """Per-phone totals in four prefix-bucket folders, each ordered by phone, with counters.

    The per-phone totals (with their line counts) are checkpointed once;
    the bucket files and the counters are both read from that, so the
    counters are exact whatever tasks are retried.
    """
    parsed = parsing.parse_flow_lines(lines, require_prefix=True, columns=["phone", "upload", "download"])
    bad_lines = _write_quarantine(parsed.quarantine, quarantine, output)
    checkpoint_dir(lines.sparkSession)
    per_phone = (traffic.with_bucket(traffic.sum_traffic(parsed.records, "phone", count_as="lines"))
                 .checkpoint())
    sinks.check_output_path(lines, output)
    sinks.write_buckets(per_phone, output, "bucket", ["phone"], traffic.TOTALS_COLUMNS)
    summary = per_phone.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("v"), F.count(F.lit(1)).alias("g")).first()
    quarantined = lines.sparkSession.read.parquet(bad_lines).count()
    return BucketCounters(summary["v"] + quarantined, summary["v"], quarantined, summary["g"])


def lowest_totals_job(totals_lines: DataFrame, output: str, quarantine: str | None = None,
                      n: int = 3, ascending: bool = True) -> None:
    """Rows of the n lowest (or highest) distinct totals of earlier totals files."""
    parsed = parsing.parse_totals_lines(totals_lines)
    _write_quarantine(parsed.quarantine, quarantine, output)
    picked = ranking.extreme_distinct(parsed.records.drop("path", "line_no"), "total", n,
                                      ["phone", "upload", "download"], ascending=ascending)
    sinks.check_output_path(totals_lines, output)
    sinks.write_tsv(picked, output, traffic.TOTALS_COLUMNS,
                    order_by=[F.col("total").asc() if ascending else F.col("total").desc()])


def lowest_totals_from_log_job(lines: DataFrame, totals_output: str, lowest_output: str,
                               quarantine: str | None = None, n: int = 3) -> None:
    """Per-phone totals as text, then one phone for each of the n lowest distinct totals.

    The second step reads the written totals back, as a later run of the
    ranking job would.
    """
    traffic_totals_job(lines, totals_output, quarantine)
    written = parsing.parse_totals_lines(read_totals(lines.sparkSession, totals_output)).records
    lowest_totals_job_from_rows(written.drop("path", "line_no"), lowest_output, n)


def lowest_totals_job_from_rows(rows: DataFrame, output: str, n: int = 3) -> None:
    picked = ranking.extreme_distinct(rows, "total", n, ["phone", "upload", "download"])
    sinks.write_tsv(picked, output, traffic.TOTALS_COLUMNS, order_by=["total"])


def reconcile_totals_job(earlier_lines: DataFrame, flow: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Earlier totals files checked against the log, phone by phone, as a Parquet table.

    One quarantine holds the invalid lines of both inputs; their ``path``
    tells where they are from.
    """
    earlier = parsing.parse_totals_lines(earlier_lines)
    fresh = parsing.parse_flow_lines(flow, columns=["phone", "upload", "download"])
    _write_quarantine(earlier.quarantine.unionByName(fresh.quarantine), quarantine, output)
    _write_table(traffic.reconcile_totals(earlier.records, fresh.records), output)


def merge_totals_job(earlier_lines: DataFrame, flow: DataFrame, output: str,
                     quarantine: str | None = None) -> None:
    """Earlier totals files merged with fresh log totals; incoming totals are recomputed."""
    earlier = parsing.parse_totals_lines(earlier_lines)
    fresh = parsing.parse_flow_lines(flow, columns=["phone", "upload", "download"])
    _write_quarantine(earlier.quarantine.unionByName(fresh.quarantine), quarantine, output)
    merged = traffic.merge_totals(earlier.records, fresh.records)
    sinks.check_output_path(earlier_lines, output)
    sinks.check_output_path(flow, output)
    sinks.write_tsv(merged, output, traffic.TOTALS_COLUMNS, order_by=["phone"])


# --- notes index ---------------------------------------------------------------------------------

def search_index_job(lines: DataFrame, output: str) -> None:
    """A search index of the lines at the new path ``output``; look words up with ``search_index.find_word``."""
    write_index(lines, output)


# --- typed tables ------------------------------------------------------------------------------

def parse_flow_lines_job(lines: DataFrame, output: str, quarantine: str) -> None:
    """Typed fixed-layout records as a Parquet table, with the quarantine beside it."""
    parsed = parsing.parse_flow_lines(lines)
    _write_quarantine(parsed.quarantine, quarantine, output)
    _write_table(parsed.records, output)


def parse_access_lines_job(lines: DataFrame, output: str, quarantine: str) -> None:
    """Typed access-log records as a Parquet table, with the quarantine beside it."""
    parsed = parsing.parse_access_lines(lines)
    _write_quarantine(parsed.quarantine, quarantine, output)
    _write_table(parsed.records, output)


def parse_totals_job(lines: DataFrame, output: str, quarantine: str) -> None:
    """Typed rows of earlier totals files as a Parquet table, with the quarantine beside it."""
    parsed = parsing.parse_totals_lines(lines)
    _write_quarantine(parsed.quarantine, quarantine, output)
    _write_table(parsed.records, output)


def dedup_records_job(records: DataFrame, output: str) -> None:
    """Distinct deliveries as a Parquet table."""
    _write_table(drop_repeated_deliveries(records), output)


def upsert_records_job(deliveries: DataFrame, target: str, batch_id: int) -> None:
    """Merge deliveries into the current-version table at ``target``.

    The table is merge-on-read: each batch of deliveries is reduced to its
    latest delivery per record and written to its own folder
    (``batch=<id>``), and :func:`read_current_records` keeps, per record,
    the delivery with the latest ``arrived`` over all batches.  A delivery
    no later than one already stored therefore never replaces it, writing a
    batch costs only that batch (the stored rows are not read), and
    rerunning a batch rewrites its own folder with the same rows.
    """
    append_batch(current_versions(deliveries), target, batch_id)


def read_current_records(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every record held in an upserted table."""
    return current_versions(read_batches(spark, target).drop("batch"))


def current_records_job(spark: SparkSession, target: str, output: str) -> None:
    """Write the upserted table at ``target`` to the new path ``output`` with one row per record."""
    write_latest(spark, target, ["record_id"], output, version="arrived")


def copy_text_job(spark: SparkSession, source: str, target: str, recursive: bool = False) -> int:
    """Copy the lines of text files (a file or a folder) to text files under ``target``.

    Lines, not bytes or file names, are kept: line endings become LF and
    the files are re-cut by the writing tasks.  Returns the checked count.
    """
    lines = read_lines(spark, source, recursive=recursive).select(F.col("value").alias("line"))
    return sinks.copy_lines(lines, target)


def copy_lines_job(lines: DataFrame, target: str) -> int:
    """Copy the ``line`` column to text files under ``target``; returns the checked line count."""
    return sinks.copy_lines(lines, target)
