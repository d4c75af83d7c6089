"""Rearranged texts against plain string slicing, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from vendaflow.llm import fill_in_middle as fim
from vendaflow.llm.words import text_blocks


def plain_example(doc_id, text, percent=100, spm_percent=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(lines)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm_percent:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    """Texts made up for the test: line ends, markers and their pieces, characters of one to four bytes."""
    rng = random.Random(11)
    parts = ["a", "word ", "\n", "\n\n", "\r\n", "é", "語", "🙂", "<", "<P", "P>", " ", "\0"]
    texts = [None, "", "\n", "\n\n\n", "no end", "end\n", "<P>", "a<S>b\nc", "<M>\n", "x" * 3000 + "\ny"]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]


@pytest.mark.parametrize("percent, spm_percent", [(100, 50), (60, 20)])
def test_examples_equal_slicing_and_are_restored(spark, percent, spm_percent):
    rows = [(i if i % 50 else None, t, "kept") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, FIM_text string").repartition(3)
    docs = docs.withColumn("other", docs["FIM_text"])
    made = fim.restore_texts(fim.fill_in_middle(docs, percent=percent, spm_percent=spm_percent))
    got = sorted((repr(r.doc_id), repr(r.text), tuple(r)[3:8], r.restored, r.other) for r in made.collect())
    assert got == sorted((repr(i), repr(t), plain_example(i, t, percent, spm_percent), t or "", "kept")
                         for i, t, _ in rows)


def test_long_texts_are_moved_slice_by_slice(monkeypatch):
    monkeypatch.setattr(fim, "SLICE", 7)
    texts = [t or "" for t in odd_texts()]
    for block in text_blocks(pa.array(texts), 200):
        held = texts[block.first:block.last]
        keys = list(range(block.first, block.last))
        columns = [c.to_pylist() for c in fim.rearrange(block, fim._draws(keys, 7), 100, 50)]
        assert list(zip(*columns)) == [plain_example(k, t) for k, t in zip(keys, held)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.restore_texts(fim.fill_in_middle(docs)).collect() == []
