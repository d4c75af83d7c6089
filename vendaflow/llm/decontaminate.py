"""Benchmark items in documents, re-parameterised ones included.

Both sides are brought to templates: numbers, units after a number and names
(capitalised words inside a sentence) become typed placeholders.  Windows of
template words are hashed and joined.  Along each alignment of a document with
an item a name must stand for the same name; numbers and units are free.

Besides, runs of original words are compared, so a verbatim copy of a whole
item, or of a long enough part of it, is found whatever it is made of."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.bitmap import build_bitmap, passes
from vendaflow.llm.words import Block, Words, list_array, mix, text_blocks

WINDOW = 5
COVERAGE = 0.4
RUN = 13
UNITS = ("mm cm m km g kg mg t l ml s ms min h hz kw mb gb inch inches foot feet yard yards mile miles "
         "ounce ounces pound pounds gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years dollar dollars euro euros cent cents percent degree degrees liter liters "
         "litre litres meter meters metre metres gram grams kilogram kilograms kilometer kilometers")

_SEPARATORS = np.arange(256) < 128
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:\n"))
_NUMBER, _UNIT, _NAME = mix(np.arange(1, 4, dtype=np.uint64))

# Characters outside ASCII by their first two bytes in UTF-8: punctuation, and
# letters of scripts without spaces (Thai to Myanmar, Khmer, Chinese, Japanese, Yi).
_MARK, _ALONE = 1, 2
_KINDS = np.zeros((256, 256), np.uint8)
for _lead, _from, _to, _kind in [
        (0xC2, 0x80, 0xBF, _MARK), (0xE2, 0x80, 0x81, _MARK), (0xE3, 0x80, 0x80, _MARK), (0xE0, 0xB8, 0xBF, _ALONE),
        (0xE1, 0x80, 0x82, _ALONE), (0xE1, 0x9E, 0x9F, _ALONE), (0xE2, 0xBA, 0xBF, _ALONE), (0xE3, 0x81, 0xBF, _ALONE),
        (0xE4, 0x80, 0xBF, _ALONE), (0xE5, 0x80, 0xBF, _ALONE), (0xE6, 0x80, 0xBF, _ALONE), (0xE7, 0x80, 0xBF, _ALONE),
        (0xE8, 0x80, 0xBF, _ALONE), (0xE9, 0x80, 0xBF, _ALONE), (0xEA, 0x80, 0x93, _ALONE), (0xEF, 0xA4, 0xAB, _ALONE),
        (0xEF, 0xBC, 0xBF, _ALONE), (0xF0, 0xA0, 0xBF, _ALONE)]:
    _KINDS[_lead, _from:_to + 1] = _kind


def _unit_hashes() -> np.ndarray:
    block = next(text_blocks(pa.array([UNITS])))
    return np.unique(block.words(_SEPARATORS).hashes)


def templates(block: Block, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a block, their original hashes, which are placeholders,
    and the bounds of the texts."""
    words = block.words(_SEPARATORS)
    first = block.data[words.starts] if len(words.starts) else np.zeros(0, np.uint8)
    second = block.data[np.minimum(words.starts + 1, len(block.data) - 1)] if len(first) else first
    number = (first >= 48) & (first <= 57)
    unit = np.zeros(len(first), bool)
    unit[1:] = number[:-1] & np.isin(words.hashes[1:], units)
    # Capitals: A to Z, and the accented ones of Latin-1 in UTF-8.
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[block.data])])
    inside = np.zeros(len(first), bool)
    inside[1:] = ends[words.starts[1:]] == ends[words.stops[:-1]]
    opening = words.bounds[:-1]
    inside[opening[opening < len(first)]] = False
    name = capital & inside & ~number
    shown = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words.hashes)
    return shown, words.hashes, number | unit | name, words.bounds


def original_words(block: Block) -> Words:
    """Words as they are; a letter of a script without spaces is a word."""
    data = block.data
    lead = np.flatnonzero(data >= 0xC2)
    kind = _KINDS[data[lead], data[np.minimum(lead + 1, len(data) - 1)]]
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    mark, alone = kind == _MARK, kind == _ALONE
    if mark.any():
        data = data.copy()
        for k in range(3):
            data[lead[mark & (size > k)] + k] = 32
    breaks = np.concatenate([lead[alone], lead[alone] + size[alone]])
    return replace(block, data=data).words(_SEPARATORS, breaks[breaks < len(data)])


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbours."""
    n = max(0, len(hashes) - size + 1)
    window = np.zeros(n, np.uint64)
    for k in range(size):
        window = window * np.uint64(0xD6E8FEB86659FD93) + hashes[k:n + k]
    return mix(window)


def _windows(docs: DataFrame, size: int, run: int, listed: tuple[np.ndarray, list[int]] | None = None) -> DataFrame:
    """Hashed windows of ``docs`` (``id, text``): ``id, run, at, window, slots, places, total``.

    ``run`` is 0 for template windows; those with fewer than two words left are
    passed over.  Their ``slots`` are the replaced values in order, ``places``
    the positions of names among them and -1 for others.  For windows of
    original words ``run`` is their length: the given one, or all words of a
    shorter text.  ``total`` is the text's number of windows of the kind.  With
    ``listed``, a bitmap and lengths of runs, only windows that may be listed
    are returned, and each run once a text."""

    def rows(ids: pa.Array, first: int, owner: np.ndarray, kind: int, at: np.ndarray, window: np.ndarray,
             slots: pa.Array, places: pa.Array, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(owner + first)), pa.array(np.full(len(at), kind), pa.int64()), pa.array(at, pa.int64()),
             pa.array(window.view(np.int64)), slots, places, pa.array(total, pa.int64())],
            names=["id", "run", "at", "window", "slots", "places", "total"])

    def template_rows(block: Block, ids: pa.Array, units: np.ndarray) -> pa.RecordBatch:
        shown, original, slot, bounds = templates(block, units)
        window = _joined(shown, size)
        n = len(window)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        replaced = np.concatenate([[0], np.cumsum(slot)])
        wanted = (owner[:n] == owner[len(owner) - n:]) & (replaced[len(slot) - n + 1:] - replaced[:n] <= size - 2)
        total = np.bincount(owner[:n][wanted], minlength=len(bounds))
        if listed:
            wanted &= passes(listed[0], window)
        at = np.flatnonzero(wanted)
        place = np.where(shown == _NAME, np.arange(len(shown)) - bounds[owner], -1)
        within = [slot[i:i + size] for i in at]
        return rows(ids, block.first, owner[at], 0, at - bounds[owner[at]], window[at],
                    list_array([original[i:i + size][w] for i, w in zip(at, within, strict=True)]),
                    list_array([place[i:i + size][w] for i, w in zip(at, within, strict=True)]), total[owner[at]])

    def run_rows(block: Block, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        words = original_words(block)
        counts = np.diff(words.bounds)
        owner = np.repeat(np.arange(len(counts)), counts)
        for length in listed[1] if listed else np.unique(np.minimum(counts[counts > 0], run)).tolist():
            window = _joined(words.hashes, length) ^ np.uint64(length)
            n = len(window)
            wanted = owner[:n] == owner[len(owner) - n:]
            if listed:
                wanted &= passes(listed[0], window)
            else:
                wanted &= np.minimum(counts, run)[owner[:n]] == length
            at = np.flatnonzero(wanted)
            if listed:
                order = np.lexsort((at, window[at], owner[at]))
                at = at[order]
                new = np.ones(len(at), bool)
                new[1:] = (window[at][1:] != window[at][:-1]) | (owner[at][1:] != owner[at][:-1])
                at = at[new]
            none = list_array([np.zeros(0, np.int64)] * len(at))
            yield rows(ids, block.first, owner[at], length, at - words.bounds[owner[at]], window[at], none, none,
                       counts[owner[at]] - length + 1)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_hashes()
        for batch in source:
            for block in text_blocks(batch.column("text")):
                if len(block.data):
                    yield template_rows(block, batch.column("id"), units)
                    yield from run_rows(block, batch.column("id"))

    return docs.mapInArrow(batches, "id long, run long, at long, window long, slots array<long>, places array<long>, "
                                    "total long")


def _agreeing(windows: Column) -> Column:
    """Places of an alignment's windows whose names agree with the alignment.

    A name agrees if it stands for the same name at most of the places of
    either.  Windows with equal originals always count."""
    once = lambda value, then: F.transform(F.array(value), then)[0]
    count = lambda rows, test: F.size(F.filter(rows, test))
    links = F.array_distinct(F.flatten(F.transform(windows, lambda w: w["names"])))
    value = lambda n: F.struct(n["old"].alias("old"), n["new"].alias("new"))
    agreed = lambda links: F.filter(F.array_distinct(F.transform(links, value)), lambda v: (
        2 * count(links, lambda n: (n["old"] == v["old"]) & (n["new"] == v["new"]))
        > F.greatest(count(links, lambda n: n["old"] == v["old"]), count(links, lambda n: n["new"] == v["new"]))))
    kept = lambda good: F.transform(
        F.filter(windows, lambda w: w["same"] | F.forall(w["names"], lambda n: F.array_contains(good, value(n)))),
        lambda w: w["item_at"])
    return F.when(F.forall(windows, lambda w: w["same"] | (F.size(w["names"]) == 0)),
                  F.transform(windows, lambda w: w["item_at"])).otherwise(once(once(links, agreed), kept))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                         coverage: float = COVERAGE, run: int = RUN) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, matched_windows, coverage, too_short``.

    A pair is returned if at least the given share of the item's template
    windows occurs in the document with consistent names, or if ``run``
    consecutive original words of the item do, whatever share of it they are.
    Of an item with fewer words all have to follow one another, so an item of
    one word is found wherever that word is; ``too_short`` marks items of fewer
    than ``window`` words, which say little about a document.  In scripts without spaces each
    letter counts as a word.  ``matched_windows`` and ``coverage`` are those of
    the kind of window with the larger share.  Texts without words match
    nothing.  Rows that repeat an id count as one document."""
    items = _windows(benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")),
                     window, run)
    items = items.select(F.col("id").alias("item_id"), "run", F.col("at").alias("item_at"), "window",
                         F.col("slots").alias("item_slots"), "places", "total")
    lengths = [r.run for r in items.filter("run > 0").select("run").distinct().collect()]   # at most ``run``
    found = _windows(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), window, run,
                     (build_bitmap(items, "window"), sorted(lengths)))
    names = F.transform(F.filter(F.arrays_zip("places", "item_slots", "slots"), lambda s: s["places"] >= 0),
                        lambda s: F.struct(s["places"].alias("place"), s["item_slots"].alias("old"),
                                           s["slots"].alias("new")))
    aligned = (found.drop("total", "places").join(items, ["run", "window"])
               .select("id", "item_id", "run", "total", (F.col("at") - F.col("item_at")).alias("shift"),
                       F.struct("item_at", (F.col("item_slots") == F.col("slots")).alias("same"),
                                names.alias("names")).alias("w"))
               .groupBy("id", "item_id", "run", "shift")
               .agg(F.collect_set("w").alias("windows"), F.first("total").alias("total")))
    verbatim = F.col("run") > 0
    share = lambda kind: F.struct(
        (F.count(F.when(kind, 1)) / F.max(F.when(kind, F.col("total")))).alias("coverage"),
        F.count(F.when(kind, 1)).alias("matched_windows"))
    return (aligned.select("id", "item_id", "run", "total", F.explode(_agreeing(F.col("windows"))).alias("place"))
            .distinct().groupBy("id", "item_id")
            .agg(F.greatest(share(verbatim), share(~verbatim)).alias("best"), F.bool_or(verbatim).alias("verbatim"),
                 F.max("run").alias("words"))
            .filter(F.col("verbatim") | (F.col("best.coverage") >= coverage))
            .select(F.col("id").alias("doc_id"), "item_id", "best.matched_windows", "best.coverage",
                    (F.col("words").between(1, window - 1)).alias("too_short")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept.

    Items that are too short to tell documents apart drop none.  Rows with a null id cannot be told apart and stay."""
    found = find_benchmark_items(docs, benchmark, doc_id, **options).filter("not too_short")
    return docs.join(found.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti").select(docs.columns)
