"""Shared pieces of the DuckDB SQL that states what the log queries return.

The SQL restates each query's rules independently of the Spark code (its
own split, its own integer check), so comparing the two catches mistakes
in either.  Tables are views named after the Parquet tables.
"""

# Cut a line at every tab, dropping trailing empty fields; DuckDB lists are 1-based.
SPLIT_TABS = (
    "CASE WHEN line = '' THEN [''] "
    "WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, chr(9)), chr(9)) END"
)

# Cut a line at every space, dropping trailing empty words.
SPLIT_SPACES = (
    "CASE WHEN line = '' THEN [''] "
    "WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)


def ascii_long(expr: str) -> str:
    """SQL for a strict ASCII 64-bit integer, null otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


# One row per distinct (path, line_no) of flow_lines with its fields.
FLOW_FIELDS = f"""
flow_fields AS (
  SELECT path, line_no, line, {SPLIT_TABS} AS f
  FROM (SELECT DISTINCT path, line_no, line FROM flow_lines)
)"""

# Valid fixed-layout lines with phone, upload and download.
FLOW_VALID = f"""
{FLOW_FIELDS},
flow_typed AS (
  SELECT path, line_no, line, f, len(f) AS n, f[2] AS phone,
         {ascii_long('f[7]')} AS upload, {ascii_long('f[8]')} AS download
  FROM flow_fields
),
flow_valid AS (
  SELECT * FROM flow_typed WHERE n >= 8 AND upload IS NOT NULL AND download IS NOT NULL
)"""

FLOW_TOTALS = f"""
{FLOW_VALID},
flow_totals AS (
  SELECT phone, CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download,
         CAST(sum(upload) + sum(download) AS BIGINT) AS total
  FROM flow_valid GROUP BY phone
)"""

ACCESS_VALID = f"""
access_fields AS (
  SELECT path, line_no, line, {SPLIT_TABS} AS f
  FROM (SELECT DISTINCT path, line_no, line FROM access_lines)
),
access_typed AS (
  SELECT path, line_no, line, f, len(f) AS n, f[2] AS phone,
         CASE WHEN len(f) >= 3 THEN {ascii_long('f[len(f) - 2]')} END AS upload,
         CASE WHEN len(f) >= 3 THEN {ascii_long('f[len(f) - 1]')} END AS download
  FROM access_fields
),
access_valid AS (
  SELECT * FROM access_typed WHERE n >= 3 AND upload IS NOT NULL AND download IS NOT NULL
)"""

TALLY_VALID = f"""
tally_fields AS (
  SELECT path, line_no, line, {SPLIT_TABS} AS f FROM tally_lines
),
tally_typed AS (
  SELECT path, line_no, line, len(f) AS n, f[1] AS phone,
         {ascii_long('f[2]')} AS upload, {ascii_long('f[3]')} AS download, {ascii_long('f[4]')} AS total
  FROM tally_fields
),
tally_valid AS (
  SELECT path, line_no, phone, upload, download, total FROM tally_typed
  WHERE n >= 4 AND upload IS NOT NULL AND download IS NOT NULL AND total IS NOT NULL
)"""

BUCKET_OF_PHONE = (
    "CAST(CASE substr(phone, 1, 3) WHEN '137' THEN 0 WHEN '138' THEN 1 WHEN '139' THEN 2 ELSE 3 END AS INTEGER)"
)

# One row per record_id: the delivery with the latest arrival.
CURRENT_RECORDS = """
current_records AS (
  SELECT * FROM (SELECT DISTINCT * FROM flow_records)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrived DESC) = 1
)"""

# Words of the notes, one row each.
NOTE_WORDS = f"""
note_words AS (
  SELECT path, line_no, unnest({SPLIT_SPACES}) AS word FROM text_lines
)"""
