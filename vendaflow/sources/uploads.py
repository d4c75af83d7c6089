"""The upload queue: pending files, their decoded text and their CSV records.

Each uploaded file is one row holding its whole payload, so the CSV is split
and bound inside that row with array expressions: records, fields and the
header live in columns of the file's row.  Parsing therefore needs no shuffle
and no join back to the file; only the records of accepted files are later
exploded into one row per line.  One payload must fit in one task, as it
already fits in one table row.

Record rules (the CSV dialect of the uploads):
- ';' separates fields and '"' quotes them; a quoted field may hold ';',
  line breaks and doubled quotes;
- records end at LF, CRLF or CR outside quotes; blank or white-space-only
  lines are not records;
- a leading byte-order mark is ignored; the first record is the header and
  binds columns by exact, case-sensitive name, so column order is free and
  extra columns are ignored;
- a record with fewer fields than the header leaves the rest empty; a record
  with more fields makes the file unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.functions.fields import regex_literal
from vendaflow.schemas import REQUIRED_HEADERS, STATE_PENDING

# One record: runs of unquoted characters other than line breaks, or quoted
# sections (which may contain anything, with doubled quotes).  Possessive
# quantifiers keep the matcher from backtracking on long files.
RECORD_RE = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'
# One field, matched after a leading ';' so no match is ever empty: a quoted
# field ending at a separator or the end, else everything up to the next ';'.
FIELD_RE = r';(?:"(?:[^"]|"")*+"(?=;|$)|[^;]*+)'
BLANK_RE = r"^\s*$"
BOM_RE = r"^\x{FEFF}"
BASE64_RE = r"^[A-Za-z0-9+/]*={0,2}$"


def pin(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The optimizer may inline a projected expression into every place that
    uses it; for a whole-file parse used by many checks that would repeat the
    parse per use.  A one-element ``inline`` generator is a plan boundary, so
    the values below it are computed once and read as plain columns above.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def parse_parallelism(spark) -> int:
    """Partitions for per-file parsing: one per core at least.

    Upload rows are few bytes per unit of CPU work, so size-based partition
    coalescing would put every file into one task; an explicit partition
    count keeps the files spread over all cores.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def precedence() -> Column:
    """Of all rows of a file, the one with the smallest value stands for it."""
    return F.struct(F.col("payload").isNull().alias("no_payload"), "uploaded_at", "payload", "ExCompanyId",
                    F.col("file_name").isNull().alias("no_name"), "file_name")


def pending_uploads(uploads: DataFrame) -> DataFrame:
    """One row per file_id whose every row is still in state 0.

    Only the small file_id column of processed rows is shuffled to find ids
    that are no longer pending; the pending rows are hash-partitioned on
    file_id once, and both the anti-join and the de-duplication reuse that
    partitioning.  Of a file's repeated rows the earliest with a payload stands
    for it, or the earliest of all if none has one; rows of the same time are
    taken in the order of payload, tenant and name.
    """
    done = uploads.where(F.col("state") != STATE_PENDING).select("file_id")
    waiting = (uploads.where(F.col("state") == STATE_PENDING)
               .repartition(parse_parallelism(uploads.sparkSession), "file_id")
               .join(done, "file_id", "left_anti"))
    return (waiting.groupBy("file_id").agg(F.min(precedence()).alias("_f"))
            .select("file_id", "_f.ExCompanyId", "_f.payload", "_f.file_name", "_f.uploaded_at"))


def decoded_bytes(payload: Column) -> Column:
    """Strict standard base64 (padding allowed, length a multiple of 4)."""
    valid = payload.rlike(BASE64_RE) & (F.length(payload) % 4 == 0)
    return F.when(valid, F.try_to_binary(payload, F.lit("base64")))


def decode_payloads(pending: DataFrame) -> DataFrame:
    """Each pending file's text: null when the payload is null, not base64 or
    not valid UTF-8; a leading byte-order mark is kept."""
    raw = decoded_bytes(F.col("payload"))
    return pending.select(
        "file_id", "ExCompanyId",
        F.try_validate_utf8(raw.cast("string")).alias("text"),
        F.length(raw).cast("bigint").alias("n_bytes"))


def split_fields(record: str) -> str:
    """SQL: the record's fields as written, quotes removed ('' when empty).

    Records without any quote character, the common case, take a plain
    split; only quoted records go through the quote-aware matcher.
    """
    unquote = ("f -> CASE WHEN substring(f, 2) LIKE '\"%\"' AND length(f) >= 3 "
               "THEN replace(substring(f, 3, length(f) - 3), '\"\"', '\"') "
               "ELSE substring(f, 2) END")
    quoted = (f"transform(regexp_extract_all(concat(';', {record}), "
              f"{regex_literal(FIELD_RE)}, 0), {unquote})")
    return f"CASE WHEN instr({record}, '\"') = 0 THEN split({record}, ';', -1) ELSE {quoted} END"


def parse_files(decoded: DataFrame) -> DataFrame:
    """Add header, data records and the position of each required column.

    Columns added: ``header`` (array of names), ``records`` (array of field
    arrays, blank lines dropped), ``n_columns``, ``n_records``, ``overlong``
    (some record has more fields than the header), ``readable`` and
    ``pos_<n>`` for each required header n (1-based, 0 when absent).
    """
    text = f"regexp_replace(text, {regex_literal(BOM_RE)}, '')"
    lines = (f"filter(regexp_extract_all({text}, {regex_literal(RECORD_RE)}, 0), "
             f"r -> NOT r RLIKE {regex_literal(BLANK_RE)})")
    parsed = pin(decoded, _all=F.expr(f"transform({lines}, r -> {split_fields('r')})"))
    parsed = parsed.withColumn("header", F.expr(
        "coalesce(try_element_at(_all, 1), CAST(array() AS ARRAY<STRING>))"))
    parsed = parsed.withColumn("records", F.expr("slice(_all, 2, greatest(size(_all) - 1, 0))")) \
        .drop("_all")
    parsed = pin(
        parsed, n_columns=F.expr("CAST(size(header) AS INT)"),
        n_records=F.expr("CAST(size(records) AS INT)"),
        overlong=F.expr("exists(records, r -> size(r) > size(header))"),
        **{position_column(h): F.expr(f"CAST(array_position(header, '{h}') AS INT)")
           for h in REQUIRED_HEADERS})
    return parsed.withColumn("readable", F.expr("text IS NOT NULL AND NOT coalesce(overlong, false)"))


def position_column(header: str) -> str:
    return "pos_" + header.replace(" ", "_")


def field(record: str, header: str) -> str:
    """SQL: a record's value under ``header``; null when the column is absent,
    the record is short, or the field is empty."""
    pos = position_column(header)
    value = f"try_element_at({record}, greatest({pos}, 1))"
    return f"CASE WHEN {pos} > 0 AND {value} != '' THEN {value} END"


def read_upload_files(uploads: DataFrame) -> DataFrame:
    """pending -> decoded -> parsed, one row per pending file."""
    pending = pending_uploads(uploads)
    return parse_files(decode_payloads(pending))


def records_of(files: DataFrame, keep: Column | None = None) -> DataFrame:
    """One row per data record (file_id, ExCompanyId, line_no, fields and the
    file's column positions) of the files selected by ``keep``."""
    chosen = files if keep is None else files.where(keep)
    pos_cols = [position_column(h) for h in REQUIRED_HEADERS]
    return chosen.select("file_id", "ExCompanyId", *pos_cols,
                         F.posexplode("records").alias("_pos", "fields")) \
        .withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos")


# Reference SQL (DuckDB dialect): pending files, a repeated file described by
# its earliest row with a payload.
PENDING_UPLOADS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY payload IS NULL, uploaded_at,
                               payload, ExCompanyId, file_name NULLS LAST) AS rn
  FROM uploads WHERE state = 0)
SELECT file_id, ExCompanyId, payload, file_name, uploaded_at FROM r
WHERE rn = 1 AND file_id NOT IN (SELECT file_id FROM uploads WHERE state <> 0)"""
