"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``text`` and ``label`` (a double) of at most ``rows`` labelled documents.

    The labels that come first by a hash of their key are chosen before any
    text is read, so only their keys are sent to the documents.  Null labels
    are left out."""
    chosen = (labels.filter(F.col(label).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("_key"), "_key", "label").limit(rows))
    return (docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("text"))
            .join(F.broadcast(chosen), "_key").select("text", "label"))
