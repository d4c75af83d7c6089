"""Toxicity by sparse logistic regression, trained with FTRL-proximal.

Features are the presence of hashed words (runs of letters), word pairs and pairs that skip one
word.  FTRL-proximal gives every feature its own learning rate and sets the
weights of uninformative features to exactly zero, so what is sent to the tasks
is a short list of weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.samples import labelled_sample
from vendaflow.llm.schemas import extended
from vendaflow.llm.words import NOT_LETTERS, list_array, mix, text_blocks

FEATURE_BITS = 20
TRAINING_ROWS = 12_000


def features(hashes: np.ndarray) -> np.ndarray:
    """Distinct feature numbers of one text, from the hashes of its words."""
    pair = hashes[:-1] * np.uint64(3) + hashes[1:]
    skip = hashes[:-2] * np.uint64(5) + hashes[2:]
    return np.unique(mix(np.concatenate([hashes, pair, skip])) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _text_features(column: pa.Array) -> Iterator[np.ndarray]:
    for block in text_blocks(column):
        words = block.words(NOT_LETTERS)
        for i in range(block.last - block.first):
            yield features(words.hashes[words.bounds[i]:words.bounds[i + 1]])


def ftrl_proximal(rows: list[np.ndarray], labels: np.ndarray, *, alpha: float = 1.0, beta: float = 1.0,
                  l1: float = 8.0, l2: float = 0.1, epochs: int = 6,
                  positive_weight: float = 4.0) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias, after passes in a fixed random order.

    Toxic texts are rare, so each counts ``positive_weight`` times."""
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * l1 * (at != size) - z[at]   # the bias is not shrunk
        active = (np.abs(z[at]) > l1) | (at == size)
        return np.where(active, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], size)
            w = weights(at)
            gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            gradient *= positive_weight if labels[i] else 1.0
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    final = weights(np.arange(size + 1))
    return final[:-1], float(final[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                   text: str = "text") -> tuple[np.ndarray, np.ndarray, float]:
    """Numbers and weights of the features that matter, and the bias.

    Trains on ``TRAINING_ROWS`` labelled documents, or on all if there are fewer."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), list_array(list(_text_features(batch.column("text"))), pa.int32())],
                names=["label", "features"])

    sample = labelled_sample(docs, labels, label, TRAINING_ROWS, key, text)
    # Sorted, so that the fit does not depend on the order of tasks.
    rows = (sample.mapInArrow(batches, "label double, features array<int>")
            .orderBy(F.xxhash64("features"), "label").toArrow())
    found = rows["features"].combine_chunks()
    parts = np.split(found.flatten().to_numpy(), found.offsets.to_numpy()[1:-1]) if len(found) else []
    weights, bias = ftrl_proximal(parts, rows["label"].to_numpy())
    kept = np.flatnonzero(weights)
    return kept, weights[kept], bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text",
                   threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from the threshold on).

    A text without words, null ones too, gets the score of the bias alone.
    Columns of those two names are replaced."""
    docs = docs.drop("score", "predicted")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, values, bias = model
        weights = np.zeros(1 << FEATURE_BITS)
        weights[numbers] = values
        for batch in source:
            sums = np.fromiter((weights[f].sum() for f in _text_features(batch.column(text))), float, batch.num_rows)
            score = 1.0 / (1.0 + np.exp(-np.clip(sums + bias, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(batches, extended(docs, "score double, predicted int"))
