"""Typed records and quarantines from raw log lines.

Three line layouts are read:

* the fixed-layout traffic log: phone at field 1, upload and download at
  fields 6 and 7 (at least eight fields);
* the ragged access log: phone at field 1, upload and download counted
  from the line's end at fields n-3 and n-2 (at least three fields);
* earlier totals files: phone, upload, download, total at fields 0-3.

Each parser returns a :class:`Parsed` pair: valid typed rows, and the
quarantine of invalid lines with ``path``, ``line_no``, ``line`` and the
first ``reason`` that applies (plus any ``quarantine_extra`` input columns).  Both halves come from one projection of the
input, so the parse is declared once and Catalyst prunes what each half
does not use.  Rows of the same ``(path, line_no)`` are repeated loads of
one line; ``dedupe=True`` keeps one of them after the rows have been
narrowed to their parsed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.fields import SPACE, TAB, field, field_count, field_from_end, split_fields
from logtally.functions.numbers import ascii_int, ascii_long
from logtally.functions.phones import has_full_prefix
from logtally.functions.times import epoch_millis_to_timestamp, utc_clock_to_timestamp
from logtally.sources.tables import LINE_KEY

TOO_FEW_FIELDS = "too_few_fields"
BAD_UPLOAD = "bad_upload"
BAD_DOWNLOAD = "bad_download"
BAD_TOTAL = "bad_total"
SHORT_PHONE = "short_phone"

FLOW_MIN_FIELDS = 8
ACCESS_MIN_FIELDS = 3
TOTALS_MIN_FIELDS = 4


@dataclass(frozen=True)
class Parsed:
    records: DataFrame
    quarantine: DataFrame


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _split(lines: DataFrame, extra: list[str]) -> DataFrame:
    keep = [c for c in dict.fromkeys(["path", "line_no", "line", "arrived", *extra]) if c in lines.columns]
    return lines.select(*keep, split_fields("line", TAB).alias("_f"))


def _behind_barrier(staged: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Evaluate ``fields`` once per row, in a one-row generator.

    A filter on a derived column would otherwise be pushed below the
    projection and re-evaluate the line split once per use; filters
    on a generator's output stay above it.
    """
    packed = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in fields.items()])))
    return staged.select(*keep, packed)


def _finish(parsed: DataFrame, available: dict[str, Column], columns: list[str] | None,
            dedupe: bool, quarantine_extra: list[str] | None = None) -> Parsed:
    wanted = list(columns or available)
    picked = list(wanted)
    if dedupe:
        picked = [c for c in LINE_KEY if c not in wanted] + picked
    keys = [c for c in picked if c in LINE_KEY]
    derived = {c: available[c] for c in picked if c not in LINE_KEY}
    derived["reason"] = F.col("reason")
    records = (_behind_barrier(parsed, keys, derived)
               .filter(F.col("reason").isNull()).select(*picked))
    kept = ["path", "line_no", "line", *(quarantine_extra or [])]
    quarantine = (_behind_barrier(parsed, kept, {"reason": F.col("reason")})
                  .filter(F.col("reason").isNotNull()))
    if dedupe:
        # Repeated loads of a line are equal in every derived column, so a
        # hash-based distinct on the narrow rows removes them.
        records = records.distinct().select(*wanted)
        quarantine = quarantine.distinct()
    return Parsed(records, quarantine)


def _checked_flow(lines: DataFrame, require_prefix: bool) -> DataFrame:
    """Fixed-layout lines with phone and measures, and the first reason why a line is bad."""
    f = F.col("_f")
    staged = _split(lines, []).select(
        "*",
        field(f, 1).alias("phone"),
        ascii_long(field(f, 6)).alias("upload"),
        ascii_long(field(f, 7)).alias("download"),
    )
    checks = [
        (field_count(f) < FLOW_MIN_FIELDS, TOO_FEW_FIELDS),
        (F.col("upload").isNull(), BAD_UPLOAD),
        (F.col("download").isNull(), BAD_DOWNLOAD),
    ]
    if require_prefix:
        checks.append((~has_full_prefix("phone"), SHORT_PHONE))
    return staged.withColumn("reason", _first_reason(*checks))


def flow_outcomes(lines: DataFrame, require_prefix: bool = False) -> DataFrame:
    """``(phone, reason)`` for each fixed-layout line: the phone of a valid one, the reason of a bad one."""
    reason = F.col("reason")
    outcome = {"phone": F.when(reason.isNull(), F.col("phone")), "reason": reason}
    return (_behind_barrier(_checked_flow(lines, require_prefix), list(LINE_KEY), outcome)
            .distinct().select("phone", "reason"))


def parse_flow_lines(lines: DataFrame, require_prefix: bool = False, dedupe: bool = True,
                     columns: list[str] | None = None, quarantine_extra: list[str] | None = None) -> Parsed:
    """Fixed-layout traffic lines as typed records.

    Valid lines have at least eight fields and ASCII-integer fields 6 and 7;
    with ``require_prefix`` the phone must also have three characters.
    ``columns`` picks the record columns (default: all of them), so that
    aggregations shuffle only what they use.
    """
    f = F.col("_f")
    staged = _checked_flow(lines, require_prefix)
    all_cols = {
        "path": F.col("path"),
        "line_no": F.col("line_no"),
        "report_time": epoch_millis_to_timestamp(field(f, 0)),
        "phone": F.col("phone"),
        "device_mac": field(f, 2),
        "client_ip": field(f, 3),
        "host": F.nullif(field(f, 4), F.lit("")),
        "category": F.nullif(field(f, 5), F.lit("")),
        "upload": F.col("upload"),
        "download": F.col("download"),
        "status": ascii_int(field(f, 8)),
    }
    return _finish(staged, all_cols, columns, dedupe, quarantine_extra)


def clean_flow_fields(lines: DataFrame, dedupe: bool = True) -> Parsed:
    """Phone, upload and download of each fixed-layout line as raw text.

    Only lines with fewer than eight fields are quarantined; the measure
    text passes through unchecked.
    """
    f = F.col("_f")
    staged = _split(lines, []).withColumn(
        "reason", _first_reason((field_count(f) < FLOW_MIN_FIELDS, TOO_FEW_FIELDS)))
    cols = {"path": F.col("path"), "line_no": F.col("line_no"), "phone": field(f, 1),
            "upload": field(f, 6), "download": field(f, 7)}
    return _finish(staged, cols, None, dedupe)


def parse_access_lines(lines: DataFrame, dedupe: bool = True, columns: list[str] | None = None,
                       quarantine_extra: list[str] | None = None) -> Parsed:
    """Ragged access-log lines as typed records.

    With n fields, upload is field n-3 and download field n-2; host (field
    4) is present only when n >= 10 and category (field 5) only when n = 11.
    """
    f = F.col("_f")
    n = field_count(f)
    staged = _split(lines, []).select(
        "*",
        field(f, 1).alias("phone"),
        ascii_long(field_from_end(f, 3)).alias("upload"),
        ascii_long(field_from_end(f, 2)).alias("download"),
    )
    staged = staged.withColumn("reason", _first_reason(
        (n < ACCESS_MIN_FIELDS, TOO_FEW_FIELDS),
        (F.col("upload").isNull(), BAD_UPLOAD),
        (F.col("download").isNull(), BAD_DOWNLOAD),
    ))
    all_cols = {
        "path": F.col("path"),
        "line_no": F.col("line_no"),
        "report_time": utc_clock_to_timestamp(field(f, 0)),
        "phone": F.col("phone"),
        "host": F.when(n >= 10, F.nullif(field(f, 4), F.lit(""))),
        "category": F.when(n == 11, F.nullif(field(f, 5), F.lit(""))),
        "upload": F.col("upload"),
        "download": F.col("download"),
    }
    return _finish(staged, all_cols, columns, dedupe, quarantine_extra)


def parse_totals_lines(lines: DataFrame, dedupe: bool = False,
                       quarantine_extra: list[str] | None = None) -> Parsed:
    """Earlier totals files (phone, upload, download, total) as typed rows.

    The total is read as written, not recomputed.  Totals tables hold no
    repeated rows, so no deduplication is done unless asked for.
    """
    f = F.col("_f")
    staged = _split(lines, []).select(
        "*",
        field(f, 0).alias("phone"),
        ascii_long(field(f, 1)).alias("upload"),
        ascii_long(field(f, 2)).alias("download"),
        ascii_long(field(f, 3)).alias("total"),
    )
    staged = staged.withColumn("reason", _first_reason(
        (field_count(f) < TOTALS_MIN_FIELDS, TOO_FEW_FIELDS),
        (F.col("upload").isNull(), BAD_UPLOAD),
        (F.col("download").isNull(), BAD_DOWNLOAD),
        (F.col("total").isNull(), BAD_TOTAL),
    ))
    cols = {c: F.col(c) for c in ["path", "line_no", "phone", "upload", "download", "total"]}
    return _finish(staged, cols, None, dedupe, quarantine_extra)


def tokens(lines: DataFrame, keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """One row per space-separated token of ``line`` (column ``word``).

    Lines are cut at every single space with trailing empty pieces dropped:
    an empty line gives one empty word and a line of spaces gives none.
    ``position`` is the token's 1-based index within its line.
    """
    keep = keep or []
    words = split_fields("line", SPACE)
    if with_position:
        return lines.select(*keep, F.posexplode(words).alias("_pos", "word")).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word")
    return lines.select(*keep, F.explode(words).alias("word"))
