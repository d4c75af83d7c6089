"""Jobs over the document, page and conversation tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaflow.llm import (
    decontaminate, exact_dedup, fill_in_middle, language, near_dedup, pieces, quality, token_counts, toxicity,
    url_filter, warc)
from vendaflow.llm.scratch import Scratch
from vendaflow.session import materialize
from vendaflow.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree to at least 80 per cent."""
    return near_dedup.label_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id stays."""
    return exact_dedup.label_duplicates(read_table(spark, tables_dir, "documents"))


# Sections of the crawl: what to leave out, and exceptions to it.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the URL rules above."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language.in_fold(F.col("doc_id"), 4, 2)
    model = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = language.in_fold(F.col("doc_id"), 3, 1)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


MIN_TOP_PROBABILITY = 0.3


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.OrdinalModel:
    """The quality model of the rated documents."""
    return quality.learn_quality(docs, read_table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is good enough to train on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    graded = quality.grade_texts(docs, quality_model(spark, docs, tables_dir)).drop("text")
    return graded.withColumn("kept", F.col("top_probability") >= MIN_TOP_PROBABILITY)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and list the records read back."""
    with Scratch(spark, "page-archive") as scratch:
        folder = f"{scratch.folder}/warc"
        warc.write_archive(read_table(spark, tables_dir, "pages"), folder)
        return materialize(warc.read_archive(spark, folder, with_payload=False).drop("url"))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text.

    The model is a SentencePiece file; by default the one in ``TOKENIZER_DIR``."""
    model = pieces.read_model(spark, model_path or default_piece_model())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = pieces.decode_tokens(pieces.encode_texts(docs, model), model)
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps, and restored again; texts are given as digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    made = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs).drop("text"))
    return made.select("doc_id", F.col("fim_lines").alias("n"), F.col("fim_form").alias("form"),
                       F.col("fim_prefix_chars").alias("prefix_chars"), F.col("fim_middle_chars").alias("middle_chars"),
                       F.sha2("fim_text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                          cache_folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds 512.

    The tokenizer is by default the byte-level one in ``TOKENIZER_DIR``.  Without a
    folder for the cache, the run starts with an empty one and drops it at the end."""
    tokenizer = token_counts.Tokenizer.read(
        spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents")
    with Scratch(spark, "count-cache") as scratch:
        cache = token_counts.CountCache(spark, cache_folder or f"{scratch.folder}/counts")
        return token_counts.count_tokens(docs, tokenizer, cache)


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
