"""Near duplicates: MinHash candidates, confirmed on the full shingle sets.

Every text becomes its set of hashed word shingles.  Equal sets are one class
and are compared once.  One-permutation hashing fills one value per bin with a
single hash of each shingle; empty bins borrow from a bin picked by a fixed
random sequence (optimal densification).  Bands of these values are buckets.

A bucket is not expanded into pairs.  One member, the centre, is compared with
all others (a star), and links are confirmed on whole sets.  That connects a
bucket of mutual copies.  Where the rest of a bucket still falls into several
components, members of different components are compared on their whole sets as
well, in tiles of bounded size that return links only.  So no link is lost to
the choice of the centre."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.bitmap import build_bitmap, passes
from vendaflow.llm.scratch import Scratch
from vendaflow.llm.words import list_array, mix, shingles, text_blocks
from vendaflow.operators.components import connected_components
from vendaflow.session import materialize

BANDS = 36
ROWS_PER_BAND = 6
TILE_SHINGLES = 1 << 19
# What tells a shingle set from others: its size and a 128-bit digest.
SET = ["n", "set_a", "set_b"]
_DIGEST_SALT = mix(np.ones(1, np.uint64))


class OnePermutation:
    """MinHash values of a sorted array of distinct, evenly spread hashes."""

    def __init__(self, bins: int):
        self.edges = (np.arange(bins + 1, dtype=np.float64) / bins * 2.0**64)
        self.edges = np.append(self.edges[:-1].astype(np.uint64), np.uint64(2**64 - 1))
        self.probes = np.random.default_rng(7).integers(0, bins, (bins, 2048), dtype=np.int32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        first = np.searchsorted(hashes, self.edges)
        first[-1] = len(hashes)
        filled = first[:-1] < first[1:]
        values = hashes[np.minimum(first[:-1], len(hashes) - 1)]
        empty = np.flatnonzero(~filled)
        source = np.arange(len(filled))
        for width in (8, 128, self.probes.shape[1]):
            if not len(empty):
                break
            hits = filled[self.probes[empty, :width]]
            at = hits.argmax(axis=1)
            found = hits[np.arange(len(empty)), at]
            source[empty[found]] = self.probes[empty[found], at[found]]
            empty = empty[~found]
        source[empty] = np.flatnonzero(filled)[0]
        return values[source]


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for block in text_blocks(column):
        words = block.words()
        for i in range(block.last - block.first):
            yield shingles(words.hashes[words.bounds[i]:words.bounds[i + 1]], size)


def _described(found: np.ndarray) -> tuple[int, int, int]:
    """The values of ``SET`` for a shingle set."""
    halves = np.array([found.sum(dtype=np.uint64), mix(found ^ _DIGEST_SALT).sum(dtype=np.uint64)], np.uint64)
    return (len(found), *halves.view(np.int64).tolist())


def _set_columns(described: list[tuple[int, int, int]]) -> list[pa.Array]:
    return [pa.array(column) for column in np.array(described, np.int64).reshape(-1, 3).T.copy()]


def signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Per row: set size, 128-bit digest of the set and its bucket keys.

    ``docs`` has the columns ``id``, ``text_hash`` and ``text``; a text without
    words has an empty set and no bucket."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = OnePermutation(bands * rows)
        salt = mix(np.arange(bands, dtype=np.uint64) + np.uint64(1))
        for batch in source:
            described, keys = [], []
            for found in _sets(batch.column("text"), shingle_words):
                described.append(_described(found))
                if not len(found):
                    keys.append(found)
                    continue
                band = minhash(found).reshape(bands, rows)
                key = salt.copy()
                for k in range(rows):
                    key = key * np.uint64(0xD6E8FEB86659FD93) + band[:, k]
                keys.append(mix(key))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), *_set_columns(described), list_array(keys)],
                names=["id", "text_hash", *SET, "keys"])

    return docs.select("id", "text_hash", "text").mapInArrow(
        batches, "id long, text_hash long, n long, set_a long, set_b long, keys array<long>")


def _wanted_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """Shingle sets of the documents listed in ``ids``, and of few others.

    An id may have several texts, so a set is told by its own digest."""
    bitmap = build_bitmap(ids.select(F.xxhash64("doc").alias("h")), "h")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            batch = batch.filter(pa.array(passes(bitmap, batch.column("h").to_numpy())))
            if batch.num_rows:
                sets = list(_sets(batch.column("text"), shingle_words))
                yield pa.RecordBatch.from_arrays([*_set_columns(list(map(_described, sets))), list_array(sets)],
                                                 names=[*SET, "hashes"])

    return (docs.filter("id is not null").select("text", F.xxhash64("id").alias("h"))
            .mapInArrow(batches, "n long, set_a long, set_b long, hashes array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets share at least ``percent`` per cent of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("hashes").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("hashes").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= percent * union).select("a", "b")


def _linked(docs: DataFrame, classes: DataFrame, scratch: Scratch, shingle_words: int,
            percent: int) -> DataFrame | None:
    """``(id, root)`` over the numbers of classes; None if no bucket is shared."""
    entries = classes.select("id", "doc", "n", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    crowded = scratch.keep(entries.join(shared, "key"))
    if crowded.isEmpty():
        return None
    sets = scratch.keep(_wanted_sets(docs, crowded.select("doc").distinct(), shingle_words).dropDuplicates(SET)
                        .join(classes.select(*SET, "id", "keys"), SET).select("id", "hashes", "keys"))
    # The member that meets most others is the likeliest original of its copies.
    weight = crowded.groupBy("id").agg(F.sum("size").alias("weight"))
    members = scratch.keep(crowded.drop("size", "doc").join(weight, "id"))
    centres = (members.groupBy("key")
               .agg(F.max(F.struct("weight", (-F.col("id")).alias("order"), "id", "n")).alias("c"))
               .select("key", F.col("c.id").alias("centre"), F.col("c.n").alias("centre_n")))
    star = (members.join(centres, "key")
            .filter((F.col("id") != F.col("centre"))
                    & (100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n")))
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())
    links = scratch.keep(_confirmed(star, sets, percent))
    roots = connected_components(links, scratch.keep)
    rest = (members.join(centres, "key").filter("id <> centre").select("key", "id", "n")
            .join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    split = (rest.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                     F.sum("n").alias("shingles"))
             .filter("low < high").select("key", "shingles"))
    more = scratch.keep(_links_between_components(rest.join(split, "key"), sets, percent))
    if more.isEmpty():
        return roots
    return connected_components(
        more.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))), scratch.keep)


def _links_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that are in different components.

    A large bucket is dealt into parts, and every two parts meet in a tile, so
    a task holds two parts at a time.  A pair that shares several buckets is
    compared in the one of its first common band."""
    parts = F.ceil(F.col("shingles") / TILE_SHINGLES)
    tiles = (members.withColumn("part", F.pmod(F.xxhash64("id"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "id", "n", "root")
             .join(sets, "id"))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        ids, n, root = (tile.column(c).to_numpy() for c in ("id", "n", "root"))
        keys = tile.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        band = int(np.flatnonzero(keys[0] == tile.column("key")[0].as_py())[0])
        hashes = tile.column("hashes").combine_chunks().flatten().to_numpy()
        stops = np.cumsum(n)
        links = []
        for i in range(len(ids) - 1):
            later = np.arange(i + 1, len(ids))
            later = later[(root[later] != root[i])
                          & (100 * np.minimum(n[later], n[i]) >= percent * np.maximum(n[later], n[i]))]
            later = later[(keys[later, :band] != keys[i, :band]).all(axis=1)]
            own = np.sort(hashes[stops[i] - n[i]:stops[i]])
            for k in later:
                other = hashes[stops[k] - n[k]:stops[k]]
                at = np.searchsorted(own, other)
                common = int((own[np.minimum(at, len(own) - 1)] == other).sum())
                if 100 * common >= percent * (n[i] + n[k] - common):
                    links.append((min(ids[i], ids[k]), max(ids[i], ids[k])))
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return tiles.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def _labelled(docs: DataFrame, doc_id: str, text: str, shingle_words: int, percent: int, bands: int,
              rows: int) -> DataFrame:
    """The columns of ``label_near_duplicates`` and a hash of each row's text."""
    plain = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    plain = plain.withColumn("text_hash", F.xxhash64("text"))
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signed = scratch.keep(signatures(plain, shingle_words, bands, rows))
        # Numbered, since a document's id may occur with several texts.
        classes = scratch.keep(
            signed.filter("n > 0").groupBy(*SET).agg(F.min("id").alias("doc"), F.first("keys").alias("keys"))
            .withColumn("id", F.monotonically_increasing_id()))
        roots = _linked(plain, classes.filter("doc is not null"), scratch, shingle_words, percent)
        named = classes.select(*SET, "id", F.col("doc").alias("component_id"))
        if roots is not None:
            named = named.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).drop("id")
            smallest = named.groupBy("root").agg(F.min("component_id").alias("component_id"))
            named = named.drop("component_id").join(smallest, "root")
        labelled = (signed.select("id", "text_hash", *SET).join(named.select(*SET, "component_id"), SET, "left")
                    .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                            F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
                            .alias("component_id"), "text_hash"))
        return materialize(labelled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def label_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                          shingle_words: int = 5, percent: int = 80, bands: int = BANDS,
                          rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when their shingle sets share at least ``percent`` per
    cent of their union.  ``component_id`` is the smallest id reachable over
    links, and the row that carries it is kept.  Texts without words (null and
    empty ones too) are linked with nothing.  Different texts under one id are
    compared like those of different ids, and each row has its own result.  A row
    with a null id gets the component of equal sets, and is kept only if no other
    row has that set.
    With 36 bands of 6 values, a pair at 80 per cent shares no bucket with a
    chance of about 2 in 100,000, and a closer one with less."""
    return (_labelled(docs, doc_id, text, shingle_words, percent, bands, rows)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, shingle_words: int = 5,
                         percent: int = 80, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns kept.

    Rows that repeat the id which stays are left as they are; remove exact
    duplicates first.  Rows with a null id stay."""
    labelled = _labelled(docs, doc_id, text, shingle_words, percent, bands, rows)
    dropped = labelled.filter("not kept").select(F.col("doc_id").alias("_dropped"), F.col("text_hash").alias("_dropped_text"))
    same = ((docs[doc_id] == dropped["_dropped"])
            & (F.xxhash64(docs[text].cast("string")) == dropped["_dropped_text"]))
    return docs.join(dropped, same, "left_anti")
