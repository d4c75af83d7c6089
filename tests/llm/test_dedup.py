"""Exact and near duplicates against brute force over all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from vendaflow.llm.exact_dedup import _mark_repeatable, drop_duplicates, label_duplicates
from vendaflow.llm.near_dedup import drop_near_duplicates, label_near_duplicates

SCHEMA = "doc_id long, text string, _id string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_components(rows, size, percent=80):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def invented_texts():
    """Texts made up for the test: originals, chains of edits, short and odd ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Émile", "émile", "ÀB"]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 20, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(8):
            edited = list(base)
            for _ in range(max(1, len(base) // rng.choice([15, 25, 40]))):
                edited[rng.randrange(len(base))] = rng.choice(words)
            texts.append("\t ".join(edited).upper() if rng.random() < 0.2 else " ".join(edited))
            if rng.random() < 0.5:
                base = edited
    texts += [None, "", " \n\t", "one", "ONE", "one two", "a b a b a b a b", "a b", "x y z", texts[0], texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in label_near_duplicates(docs, shingle_words=size).collect()}
    assert found == brute_components(rows, size)


def test_near_duplicates_of_documents_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in label_near_duplicates(docs, shingle_words=2).collect()}
    assert found == brute_components(rows, 2)


def test_unlike_members_of_a_bucket_are_all_compared(spark):
    # One band of one value puts every text with the same rarest pair together.
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = {r.doc_id: r.component_id
             for r in label_near_duplicates(docs, shingle_words=1, percent=60, bands=60, rows=1).collect()}
    assert found == {i: v[1] for i, v in brute_components(rows, 1, 60).items()}


def test_texts_that_share_an_id_are_compared_one_by_one(spark):
    texts = [t for _, t in invented_texts()]
    ids = [i % 7 + 10 * (i % 3) for i in range(len(texts))]
    by_row = brute_components(list(enumerate(texts)), 1, 60)
    smallest = {}
    for row, (_, root, _) in by_row.items():
        smallest[root] = min(smallest.get(root, ids[row]), ids[row])
    expected = [(ids[row], n, smallest[root]) for row, (n, root, _) in by_row.items()]
    docs = spark.createDataFrame([(i, t, str(row)) for row, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)
    options = {"shingle_words": 1, "percent": 60, "bands": 60, "rows": 1}
    found = label_near_duplicates(docs, **options).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(expected)
    left = {int(r._id) for r in drop_near_duplicates(docs, **options).collect()}
    assert left == {row for row, (i, _, component) in enumerate(expected) if i == component}


def test_near_duplicates_are_dropped_with_all_columns(spark):
    rows = [(1, "a b c d e f g", "p"), (2, "A b c d e f g", "q"), (3, None, None), (None, "a b c d e f g", "r"),
            (None, None, "s")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, r._id or "") for r in kept)) == [(0, "r"), (0, "s"), (1, "p"), (3, "")]
    empty = spark.createDataFrame([], SCHEMA)
    assert label_near_duplicates(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_exact_duplicates_equal_grouping(spark):
    long = "x" * 5000
    rows = [(1, "a", "p"), (5, "a", "q"), (3, "a ", "r"), (4, None, "s"), (2, "", "t"), (6, long + "1", "u"),
            (7, long + "2", "v"), (8, long + "1", "w"), (9, "É", None), (9, "É", "again"), (None, "z", "n")]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    expected = sorted(
        (i or 0, max((x or 0 for x in groups[t or ""])), len(groups[t or ""]),
         (i or 0) == max(x or 0 for x in groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
        for i, t, _ in rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept, r.text_sha256)
                   for r in label_duplicates(docs).collect())
    assert found == expected
    left = drop_duplicates(docs).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 3, 4, 5, 7, 8, 9]
    assert drop_duplicates(docs.filter("doc_id < 9")).columns == docs.columns
    assert label_duplicates(docs.limit(0)).count() == 0 and drop_duplicates(docs.limit(0)).count() == 0


def test_unique_texts_are_not_moved(spark):
    docs = spark.createDataFrame([(i, f"text {i * i}", "x") for i in range(300)] + [(900, "text 4", "y")], SCHEMA)
    left = drop_duplicates(docs)
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(300) if i != 2] + [900]
    # All lengths and beginnings that occur once stay in the first part of the union.
    marked = _mark_repeatable(docs, "text")
    assert marked.filter("possible").count() < 30 and marked.filter("possible and text = 'text 4'").count() == 2
