"""Token counts against the tokenizer's own, and what the cache saves."""

from __future__ import annotations

import os
import random

import pytest

from vendaflow.llm import token_counts
from vendaflow.llm.token_counts import CountCache, Tokenizer, count_tokens


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.read(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def library_counts(texts):
    from tokenizers import Tokenizer as Loaded

    loaded = Loaded.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [len(loaded.encode(t or "", add_special_tokens=False)) for t in texts]


def odd_texts():
    """Texts made up for the test: white space of all kinds, contractions, special strings."""
    rng = random.Random(2)
    parts = ["word", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "'s", "'ll", "12", "é", "語", "🙂", "!?",
             "<|endoftext|>", "<|endof", "﻿", "​"]
    return [None, "", " ", "a" * 5000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(500)]


def test_counts_are_the_librarys(spark, tokenizer, tmp_path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, digest string").repartition(3)
    got = count_tokens(docs, tokenizer, CountCache(spark, f"{tmp_path}/counts"), limit=20).collect()
    expected = [(i if i % 9 else None, len((t or "").encode()), n, n > 20)
                for (i, t), n in zip(enumerate(texts), library_counts(texts))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_only_new_texts_are_encoded(spark, tokenizer, tmp_path, monkeypatch):
    """Half of the rows share one text; a second run encodes only what was added."""
    cache = CountCache(spark, f"{tmp_path}/counts")
    rows = [(i, "the same text" if i % 2 else f"text {i % 40}") for i in range(2000)]
    seen = []

    def counted(texts, chosen, inner=token_counts.encode_counts):
        seen.append(texts.count())
        return inner(texts, chosen)

    monkeypatch.setattr(token_counts, "encode_counts", counted)
    first = count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, cache)
    more = [*rows, (5000, "another text"), (5001, "another text")]
    second = count_tokens(spark.createDataFrame(more, "doc_id long, text string"), tokenizer, cache)
    assert seen == [21, 1]
    assert first.count() == 2000 and second.count() == 2002
    assert {r.doc_id: r.n_tokens for r in second.collect()} == dict(
        zip([i for i, _ in more], library_counts([t for _, t in more])))


def test_other_tokenizers_have_their_own_counts(spark, tokenizer, tmp_path):
    cache = CountCache(spark, f"{tmp_path}/counts")
    pieces = Tokenizer.read(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(1, "unbelievable words"), (2, "")], "doc_id long, text string")
    counts = [sorted((r.doc_id, r.n_tokens) for r in count_tokens(docs, t, cache).collect()) for t in (tokenizer, pieces)]
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=pieces.content)
    assert counts == [[(1, library_counts(["unbelievable words"])[0]), (2, 0)],
                      [(1, len(model.encode("unbelievable words"))), (2, 0)]]
    assert tokenizer.version != pieces.version


def test_empty_table(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, tokenizer, CountCache(spark, f"{tmp_path}/counts")).collect() == []
