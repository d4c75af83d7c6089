"""Exact duplicates by progressive refinement, with built-in functions only.

Texts are compared in three steps, each over what the step before could not
tell apart: byte length, then a hash of the first characters, then SHA-256 of
the full content.  The first two steps move a few bytes per row.  A small Bloom
filter of the lengths and beginnings that occur more than once then tells most
unique texts where they lie, so they are neither hashed in full nor moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.bloom import bloom_blocks, filter_size, mark_possible
from vendaflow.session import materialize

PREFIX_CHARS = 256


def _content(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _key(text: str) -> Column:
    """Length and beginning of a text in one value."""
    return F.struct(F.octet_length(_content(text)).alias("length"),
                    F.xxhash64(F.substring(_content(text), 1, PREFIX_CHARS)).alias("prefix"))


def _shared_keys(docs: DataFrame, text: str) -> DataFrame:
    """Keys of texts, as ``_key``, that more than one row has."""
    slim = docs.select(_key(text).alias("_key"))
    same_length = slim.groupBy("_key.length").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("length")
    return (slim.select("_key", "_key.length").join(same_length, "length", "left_semi")
            .groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key"))


def _mark_repeatable(rows: DataFrame, text: str) -> DataFrame:
    """Add ``possible`` to every row: false if no other row has the text."""
    shared = materialize(_shared_keys(rows, text))
    blocks = filter_size(shared.count())
    return mark_possible(rows.withColumn("_key", _key(text)), "_key", bloom_blocks(shared, "_key", blocks), blocks)


def _groups(rows: DataFrame) -> DataFrame:
    """Groups of equal texts among rows of ``_id, _text``."""
    per_id = (rows.select("_id", F.sha2(_content("_text"), 256).alias("_sha256"))
              .groupBy("_sha256", "_id").agg(F.count(F.lit(1)).alias("_rows")))
    return (per_id.groupBy("_sha256")
            .agg(F.max("_id").alias("keep_id"), F.sum("_rows").alias("group_size"),
                 F.max(F.struct("_id", "_rows"))["_rows"].alias("_kept_rows"))
            .filter("group_size > 1"))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of at least two rows with identical texts.

    Returns ``_sha256, keep_id, group_size, _kept_rows``: the largest id stays,
    and ``_kept_rows`` counts the rows that carry it.  A null text is an empty
    one; rows whose ids are all null keep a null id."""
    slim = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    return _groups(_mark_repeatable(slim, "_text").filter("possible"))


def label_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays for its text,
    the number of equal texts, whether it stays, and the text's SHA-256.

    Repeated rows with the id that stays are all marked as kept; the filter
    ``drop_duplicates`` leaves one of them.  An empty table gives no rows."""
    rows = docs.select(F.col(doc_id).alias("doc_id"),
                       F.sha2(_content(text), 256).alias("text_sha256"))
    groups = duplicate_groups(docs, doc_id, text).withColumnRenamed("_sha256", "text_sha256")
    # A text without a group is unique; null ids compare as equal.
    single = F.col("group_size").isNull()
    return (rows.join(groups, "text_sha256", "left")
            .select("doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (single | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Where several rows carry the id that stays, one of them is left."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    rows = _mark_repeatable(rows, "_text")
    unique, others = rows.filter("not possible").select("_row.*"), rows.filter("possible")
    groups = materialize(_groups(others))
    marked = (others.select("_row", "_id", F.sha2(_content("_text"), 256).alias("_sha256"))
              .join(groups, "_sha256", "left")
              .filter(F.col("group_size").isNull() | F.col("_id").eqNullSafe(F.col("keep_id"))))
    if groups.filter("_kept_rows > 1").isEmpty():
        return unique.union(marked.select("_row.*"))
    single = marked.filter(F.coalesce("_kept_rows", F.lit(1)) == 1).select("_row.*")
    repeated = marked.filter("_kept_rows > 1").dropDuplicates(["_sha256"]).select("_row.*")
    return unique.union(single).union(repeated)
