"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a labelled
sample.  A text is parsed greedily into the longest phrases that occur in the
sample.  The closer the languages, the longer the phrases, so the language that
needs the fewest phrases wins.  Texts are cut into short lanes that advance
together, one byte a step, which keeps the work in NumPy and bounds memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.schemas import extended
from vendaflow.llm.words import text_blocks

SAMPLE_DOCUMENTS = 400      # per language
SAMPLE_BYTES = 40_000       # per language, dealt evenly over its sample documents
PIECE_BYTES = 100
STRETCHES = 8               # of a text longer than the whole sample
LANE = 256
UNDETERMINED = "und"

# Letters are lower-cased; every other ASCII byte separates words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single separators only, with the texts' new bounds."""
    data = _FOLD[data]
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def suffix_automaton(sample: np.ndarray, symbol: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions (state, symbol) of all substrings; 0 means there is none.

    State 1 is the start.  ``symbol`` maps bytes to 1 and up, 0 is unknown."""
    step: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for s in symbol[sample].tolist():
        new = len(step)
        step.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and s not in step[at]:
            step[at][s] = new
            at = link[at]
        if at:
            target = step[at][s]
            if length[at] + 1 == length[target]:
                link[new] = target
            else:
                clone = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at and step[at].get(s) == target:
                    step[at][s] = clone
                    at = link[at]
                link[target] = link[new] = clone
        last = new
    table = np.zeros((len(step), symbols), np.int32)
    for state, moves in enumerate(step):
        table[state, list(moves)] = list(moves.values())
    return table


@dataclass
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray
    tables: list[np.ndarray]

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases needed for each text (rows) in each language (columns)."""
        sizes = np.diff(bounds)
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        first = np.concatenate([[0], np.cumsum(lanes)])[:-1]
        start = bounds[owner] + (np.arange(len(owner)) - first[owner]) * LANE
        width = np.minimum(start + LANE, bounds[owner + 1]) - start
        order = np.argsort(-width, kind="stable")
        start, width, owner = start[order], width[order], owner[order]
        symbols = self.symbol[data]
        result = np.zeros((len(sizes), len(self.tables)))
        alive = np.searchsorted(-width, -np.arange(1, LANE + 1), "right")
        for k, table in enumerate(self.tables):
            flat, columns = table.reshape(-1), table.shape[1]
            opening = table[1]
            state = np.zeros(len(start), np.int32)
            count = np.zeros(len(start), np.int32)
            for i in range(int(width.max(initial=0))):
                n = alive[i]
                s = symbols[start[:n] + i]
                moved = flat[state[:n] * columns + s]
                ended = moved == 0
                count[:n] += ended
                state[:n] = np.where(ended, opening[s], moved)
            result[:, k] = np.bincount(owner, count, len(sizes))
        return result


def _stretches(text: str, place: Column) -> Column:
    """``text``, or of a longer one ``SAMPLE_BYTES`` characters in stretches from all its parts."""
    size = SAMPLE_BYTES // STRETCHES
    part = F.length(text) / STRETCHES
    starts = [(part * k + (part - size) * place).cast("int") + 1 for k in range(STRETCHES)]
    return F.when(F.length(text) <= SAMPLE_BYTES, F.col(text)).otherwise(
        F.concat_ws(" ", *[F.substring(text, start, F.lit(size)) for start in starts]))


def spread_pieces(data: np.ndarray, share: int, place: float) -> np.ndarray:
    """``share`` bytes of ``data`` in pieces from equal parts of it, each as far
    into its part as ``place`` (0 to 1) says."""
    if len(data) <= share:
        return data
    pieces = max(1, share // PIECE_BYTES)
    size, part = share // pieces, len(data) / pieces
    starts = (np.arange(pieces) * part + (part - size) * place).astype(int)
    return data[(starts[:, None] + np.arange(size)).ravel()]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Build one automaton per language from a bounded sample of labelled rows.

    The sample takes the ``SAMPLE_DOCUMENTS`` rows of each language that come
    first by a hash of ``key``, and at most ``SAMPLE_BYTES`` of them in all:
    with all rows taken, about 100 bytes of each.  These are pieces spread over
    the whole text, at places given by another hash of ``key``, so an opening
    that many texts share does not stand for the language.  Rows without text
    or language are left out."""
    rank = F.xxhash64(key)
    place = F.pmod(F.xxhash64(F.lit("place"), key), F.lit(1 << 20)) / (1 << 20)
    rows = (docs.filter(F.col(lang).isNotNull() & (F.length(text) > 0))
            .groupBy(F.col(lang).alias("lang"), F.pmod(rank, F.lit(SAMPLE_DOCUMENTS)).alias("slot"))
            .agg(F.min_by(F.struct(_stretches(text, place).alias("text"), place.alias("place")), rank).alias("row"))
            .orderBy("lang", "slot").select("lang", "row.text", "row.place").toArrow())
    samples = {}
    for name in pc.unique(rows["lang"]).to_pylist():
        own = rows.filter(pc.equal(rows["lang"], name))
        texts, places = own["text"].combine_chunks(), own["place"].to_pylist()
        share = SAMPLE_BYTES // len(texts)
        parts = []
        for block in text_blocks(texts):
            data, bounds = folded(block.data, block.bounds)
            parts += [spread_pieces(data[a:b], share, place) for a, b, place in
                      zip(bounds[:-1], bounds[1:], places[block.first:block.last], strict=True)]
        samples[name] = np.concatenate(parts)
    known = np.unique(np.concatenate([*samples.values(), np.zeros(0, np.uint8)]))
    symbol = np.zeros(256, np.intp)
    symbol[known] = np.arange(len(known)) + 1
    return LanguageModel(list(samples), symbol,
                         [suffix_automaton(s, symbol, len(known) + 1) for s in samples.values()])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    ``score`` is the winner's share when each language is weighted by the
    inverse square of its phrases, so it lies between 0 and 1.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language.  Ties go to the first language by name.  Columns
    of those two names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)   # bounded by the sample
    docs = docs.drop("lang_pred", "score")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in source:
            found, scores = [], []
            column = batch.column(text)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for block in text_blocks(column):
                data, bounds = folded(block.data, block.bounds)
                if model.languages:
                    weight = 1.0 / (1.0 + model.phrases(data, bounds)) ** 2
                    best = weight.argmax(axis=1)
                    score = weight.max(axis=1) / weight.sum(axis=1)
                else:
                    best, score = np.zeros(len(bounds) - 1, int), np.zeros(len(bounds) - 1)
                known = letters[block.first:block.last] & bool(model.languages)
                found.append(names[np.where(known, best, len(names) - 1)])
                scores.append(np.where(known, score, 0.0))
            join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, join(found, pa.string()), join(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(batches, extended(docs, "lang_pred string, score double"))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by CRC-32 of its key."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
