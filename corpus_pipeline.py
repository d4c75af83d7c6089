"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that its predecessor kept and works on all of
them.  The stages up to the last return documents with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaflow.llm import decontaminate, exact_dedup, jobs, near_dedup, pieces, quality
from vendaflow.session import materialize
from vendaflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the rated ones, does not reject."""
    return quality.keep_good_texts(docs, jobs.quality_model(spark, docs, sf_dir),
                                   min_top_probability=jobs.MIN_TOP_PROBABILITY)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose runs of five words agree to 80 per cent."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    model = pieces.read_model(spark, jobs.default_piece_model())
    return (pieces.encode_texts(docs.select("doc_id", "source", "lang", "text"), model)
            .select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is computed once."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
