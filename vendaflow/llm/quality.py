"""Text quality by ordinal regression on graded ratings.

All grades share one weight per hashed character triple and one for words that
repeat the word before them; ordered thresholds on the resulting score separate
neighbouring grades (a cumulative-link model).  A text's score is a mean over
the text, so its length does not matter; very short texts are drawn to zero.
The model gives the expected grade and the probability of reaching the top
grade."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.samples import labelled_sample
from vendaflow.llm.schemas import extended
from vendaflow.llm.words import Block, list_array, text_blocks

FEATURE_BITS = 16
TRAINING_ROWS = 6_000
SCALE = 30.0
SMOOTHING = 20             # triples added to every text's length
REPEATED = 1 << FEATURE_BITS   # the feature after those of the triples


def _triples(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature number of every byte triple, and where each text's triples start and stop."""
    data = block.data.astype(np.uint32)
    joined = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
    return joined, block.bounds[:-1], np.maximum(block.bounds[1:] - 2, block.bounds[:-1])


def _repeated(block: Block) -> np.ndarray:
    """Share of each text's words that repeat the word before them."""
    words = block.words()
    same = np.zeros(len(words.hashes) + 1, np.int64)
    np.cumsum(words.hashes[1:] == words.hashes[:-1], out=same[2:])
    first, stop = words.bounds[:-1], words.bounds[1:]
    count = np.where(stop > first, same[stop] - same[np.minimum(first + 1, stop)], 0)
    return count / np.maximum(stop - first, 1)


@dataclass
class OrdinalModel:
    weights: np.ndarray      # per feature
    thresholds: np.ndarray   # ascending, one fewer than grades
    grades: np.ndarray       # ascending

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability that the grade exceeds each threshold."""
        return 1.0 / (1.0 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -35, 35)))


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], ratings: np.ndarray, *, steps: int = 150,
                rate: float = 0.3, l2: float = 1e-4) -> OrdinalModel:
    """Fit by full-batch AdaGrad; ``features`` are numbers and shares per text.

    Grades weigh alike, however many texts have them."""
    grades, level = np.unique(ratings, return_inverse=True)
    size = REPEATED + 1
    if len(grades) < 2:
        return OrdinalModel(np.zeros(size), np.zeros(0), grades)
    number = np.concatenate([f[0] for f in features])
    share = np.concatenate([f[1] for f in features]) * SCALE
    row = np.repeat(np.arange(len(features)), [len(f[0]) for f in features])
    balance = 1.0 / (np.bincount(level)[level] * len(grades))
    weights, seen = np.zeros(size), np.full(size, 1e-8)
    # The first threshold and the logarithms of the gaps keep the order.
    cuts, cuts_seen = np.zeros(len(grades) - 1), np.full(len(grades) - 1, 1e-8)
    for _ in range(steps):
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
        score = np.bincount(row, share * weights[number], len(features))
        upper = np.append(thresholds, np.inf)[level]
        lower = np.insert(thresholds, 0, -np.inf)[level]
        below = lambda cut: 1.0 / (1.0 + np.exp(np.clip(score - cut, -35, 35)))
        p_up, p_low = below(upper), np.where(np.isinf(lower), 0.0, below(lower))
        p_up = np.where(np.isinf(upper), 1.0, p_up)
        mass = np.maximum(p_up - p_low, 1e-9)
        d_up, d_low = p_up * (1 - p_up) / mass * balance, p_low * (1 - p_low) / mass * balance
        gradient = np.bincount(number, share * (d_up - d_low)[row], size) + l2 * weights
        by_cut = np.array([d_low[level == k + 1].sum() - d_up[level == k].sum() for k in range(len(cuts))])
        cut_gradient = np.append(by_cut.sum(), np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(cuts[1:]))
        seen += gradient**2
        cuts_seen += cut_gradient**2
        weights -= rate * gradient / np.sqrt(seen)
        cuts -= rate * cut_gradient / np.sqrt(cuts_seen)
    return OrdinalModel(weights, cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]), grades)


def learn_quality(docs: DataFrame, ratings: DataFrame, rating: str = "quality", key: str = "doc_id",
                  text: str = "text") -> OrdinalModel:
    """Fit on ``TRAINING_ROWS`` rated documents, or on all if there are fewer.

    Null ratings and empty texts are left out."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            numbers, shares = [], []
            for block in text_blocks(batch.column("text")):
                joined, starts, stops = _triples(block)
                for a, b, repeated in zip(starts, stops, _repeated(block), strict=True):
                    number, count = np.unique(joined[a:b], return_counts=True)
                    numbers.append(np.append(number, REPEATED).astype(np.int32))
                    shares.append(np.append(count / (b - a + SMOOTHING), repeated).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), list_array(numbers, pa.int32()), list_array(shares, pa.float32())],
                names=["label", "numbers", "shares"])

    sample = labelled_sample(docs, ratings, rating, TRAINING_ROWS, key, text).filter(F.octet_length("text") > 2)
    # Sorted, so that the fit does not depend on the order of tasks.
    rows = (sample.mapInArrow(batches, "label double, numbers array<int>, shares array<float>")
            .orderBy(F.xxhash64("numbers", "shares"), "label").toArrow())
    columns = [rows[c].combine_chunks() for c in ("numbers", "shares")]
    parts = [np.split(c.flatten().to_numpy(), c.offsets.to_numpy()[1:-1]) if len(c) else [] for c in columns]
    return fit_ordinal(list(zip(*parts, strict=True)), rows["label"].to_numpy())


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``top_probability`` to every row.

    A text of fewer than three bytes, null ones too, has no content to judge
    and gets the lowest grade with probability 0.  A model that has seen one
    grade only returns that grade with probability 1; one that has seen none
    returns null grades.  Columns of those two names are replaced."""
    docs = docs.drop("expected_grade", "top_probability")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = model.grades
        for batch in source:
            expected, top = [np.zeros(0)], [np.zeros(0)]
            for block in text_blocks(batch.column(text)):
                joined, starts, stops = _triples(block)
                sums = np.concatenate([[0.0], np.cumsum(model.weights[joined])])
                size = stops - starts
                a, b = np.minimum(starts, len(joined)), np.minimum(stops, len(joined))
                score = (sums[b] - sums[a]) / (size + SMOOTHING) + model.weights[REPEATED] * _repeated(block)
                tails = model.tails(score * SCALE)
                judged = size > 0
                if len(grades):
                    expected.append(np.where(judged, grades[0] + tails @ np.diff(grades), grades[0]))
                    top.append(np.where(judged, tails[:, -1] if len(grades) > 1 else 1.0, 0.0))
                else:
                    expected.append(np.full(len(size), np.nan))
                    top.append(np.full(len(size), np.nan))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(expected), from_pandas=True),
                 pa.array(np.concatenate(top), from_pandas=True)],
                names=[*batch.schema.names, "expected_grade", "top_probability"])

    return docs.mapInArrow(batches, extended(docs, "expected_grade double, top_probability double"))


def keep_good_texts(docs: DataFrame, model: OrdinalModel, text: str = "text",
                    min_top_probability: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text reaches the top grade with at least that
    probability, all columns kept.  Texts without content go; with a model that
    has seen no ratings every row stays."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    graded = grade_texts(plain, model, f"c{docs.columns.index(text)}")
    good = F.coalesce(F.col("top_probability") >= min_top_probability, F.lit(True))
    return graded.filter(good).select(plain.columns).toDF(*docs.columns)
