"""Writing sale lines as upload-format CSV files, and reading such files back
as upload-queue rows.

The files use the upload dialect: ';' separator, '"' quoting with doubled
quotes, a header row, decimal comma in measures and 'yyyy-MM-dd HH:mm:ss'
times.  Spark's CSV writer produces them in parallel (one file per task and
partition folder, each with its header), and leading or trailing blanks in
names are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType

from vendaflow.functions.times import ntz
from vendaflow.schemas import STATE_PENDING


def upload_text_columns(df: DataFrame) -> DataFrame:
    """Every column as the text an upload file carries."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, DecimalType):
            c = F.translate(c.cast("string"), ".", ",")
        elif isinstance(f.dataType, TimestampNTZType):
            c = F.substring(c.cast("string"), 1, 19)
        elif isinstance(f.dataType, TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def write_sales_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write upload-format CSV files under ``path`` (optionally one folder per
    value of ``partition_by``, kept as a column in the files too)."""
    text = upload_text_columns(df)
    writer_df = text
    if partition_by:
        writer_df = text.withColumn("_part", F.col(f"`{partition_by}`"))
    writer = (writer_df.write.mode("errorifexists").option("sep", ";").option("header", True)
              .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False).option("lineSep", "\n"))
    if partition_by:
        writer = writer.partitionBy("_part")
    writer.csv(path)


def uploads_from_files(spark: SparkSession, path: str, tenant: int,
                       uploaded_at: dt.datetime) -> DataFrame:
    """Upload-queue rows (state 0) for the CSV files landed under ``path``:
    one row per file, payload = base64 of its bytes, file_id from its path."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").load(path))
    return files.select(
        F.abs(F.xxhash64("path")).alias("file_id"),
        F.lit(tenant).cast("int").alias("ExCompanyId"),
        F.regexp_replace(F.base64("content"), r"[\r\n]", "").alias("payload"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        ntz(uploaded_at).alias("uploaded_at"),
        F.lit(STATE_PENDING).alias("state"),
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("timestamp_ntz").alias("processed_date"))


LINES_PER_FILE = 1_000_000


def csv_record(columns: list) -> Column:
    """One record: fields joined by ';', quoted only where they need it."""
    quoted = [F.when(c.rlike('[;"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
              .otherwise(c) for c in columns]
    return F.concat_ws(";", *quoted)


def write_records(records: DataFrame, header: str, path: str, group: str) -> None:
    """Write ``record`` texts as UTF-8 files, each with the header first.

    Every value of ``group`` has files of its own, one per million records, so a
    large group is written by several tasks."""
    parts = records.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / LINES_PER_FILE).alias("_parts"))
    lines = (records.join(F.broadcast(parts), group)
             .select(group, F.pmod(F.xxhash64("record"), "_parts").alias("part"), F.lit(1).alias("_place"), "record"))
    headers = parts.select(group, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("part"),
                           F.lit(0).alias("_place"), F.lit(header).alias("record"))
    (lines.unionByName(headers).repartition(group, "part").sortWithinPartitions(group, "part", "_place")
     .drop("_place").write.partitionBy(group, "part").text(path))
