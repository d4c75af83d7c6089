"""How many tokens every text has, with the counts of known texts kept.

Counting tokens means encoding the whole text.  A corpus is counted again whenever
it grows or is filtered anew, while most of its texts stay the same.  A cache
therefore holds one count for each text and tokenizer, both named by a digest.
Only texts without an entry are encoded, each once, and then added."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaflow.llm.hot_keys import join_counted
from vendaflow.llm.scratch import Scratch
from vendaflow.session import materialize

BATCH_BYTES = 1 << 20
_WORD_END = re.compile(r"(?<=\S)(?= )")
CACHE_DDL = "digest binary, n_tokens long, tokenizer string"


class Tokenizer:
    """A tokenizer file of the ``tokenizers`` (.json) or ``sentencepiece`` (.model) library."""

    def __init__(self, name: str, content: bytes):
        self.name, self.content = name, content

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Read a file by Spark's own reader."""
        return cls(path.rsplit("/", 1)[-1], bytes(spark.read.format("binaryFile").load(path).first()["content"]))

    @property
    def version(self) -> str:
        """A digest of the file and of the library's version, which may change counts too."""
        import sentencepiece
        import tokenizers

        library = sentencepiece if self.name.endswith(".model") else tokenizers
        return hashlib.sha256(f"{library.__name__} {library.__version__}\n".encode() + self.content).hexdigest()

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without tokens that mark its beginning or end."""
        return _counter(self.name.endswith(".model"), self.content)(texts)


@lru_cache(maxsize=2)
def _counter(pieces: bool, content: bytes) -> Callable[[list[str]], list[int]]:
    """The loaded tokenizer of this process, which tasks share one after the other."""
    if pieces:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in encoder.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # one task has one core
    from tokenizers import Tokenizer as Loaded

    encoder = Loaded.from_buffer(content)
    encoder.no_truncation()
    encoder.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(e) for e in encoder.encode_batch_fast(texts, add_special_tokens=False)]

    described = json.loads(content)
    splitter = described.get("pre_tokenizer") or {}
    if described.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") \
            or not splitter.get("use_regex", True):
        return count
    return WordCounter(count, [token["content"] for token in described.get("added_tokens", [])])


class WordCounter(dict):
    """Adds up the tokens of a text's words, and remembers them.

    Byte-level tokenizers never join a space to what stands before it, so a text may
    be cut there.  A text that holds a special string is left whole."""

    REMEMBERED, LONGEST = 500_000, 64

    def __init__(self, count: Callable[[list[str]], list[int]], special: list[str]):
        super().__init__()
        self.count, self.special = count, special

    def __call__(self, texts: list[str]) -> list[int]:
        parts = [[t] if any(s in t for s in self.special) else _WORD_END.split(t) for t in texts]
        if len(self) > self.REMEMBERED:
            self.clear()
        new = list({word for words in parts for word in words if word not in self})
        self.update(zip(new, self.count(new)))
        found = [sum(map(self.__getitem__, words)) for words in parts]
        for word in new:
            if len(word) > self.LONGEST:
                del self[word]
        return found


class CountCache:
    """Stored token counts in a folder that all executors share.

    Rows are only ever added.  Two jobs that run at once may both add a text; it has
    the same count in both rows, and reading leaves one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def read(self, version: str) -> DataFrame:
        """``digest`` and ``n_tokens`` of all texts counted with a tokenizer."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(path):
            return self.spark.createDataFrame([], CACHE_DDL).drop("tokenizer")
        return (self.spark.read.schema(CACHE_DDL).parquet(self.folder).filter(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    def append(self, counts: DataFrame, version: str) -> None:
        (counts.select("digest", "n_tokens", F.lit(version).alias("tokenizer"))
         .write.mode("append").partitionBy("tokenizer").parquet(self.folder))


def _content(text: str):
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def encode_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``digest`` and ``n_tokens`` of every row of ``digest, text``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            group, size, counts = [], 0, []
            for text in batch.column("text"):
                group.append(text.as_py())
                size += len(group[-1])
                if size >= BATCH_BYTES:
                    counts += tokenizer.counts(group)
                    group, size = [], 0
            counts += tokenizer.counts(group) if group else []
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(batches, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: CountCache, limit: int = 512, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row.

    ``over_limit``: more than ``limit`` tokens.  A null text counts as an empty one,
    which has no tokens.  Special strings inside a text are read as the tokenizer's
    library does by default.  Texts that the cache lacks are added to it."""
    spark, version = docs.sparkSession, tokenizer.version
    digest = F.unhex(F.sha2(_content(text), 256))
    with Scratch(spark, "token-counts") as scratch:
        rows = scratch.keep(docs.select(F.col(doc_id).alias("doc_id"), digest.alias("digest"),
                                        F.octet_length(_content(text)).cast("long").alias("n_bytes")))
        distinct = scratch.keep(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n_rows")))
        missing = distinct.join(cache.read(version), "digest", "left_anti").select("digest")
        wanted = docs.select(digest.alias("digest"), _content(text).alias("text"))
        # One text of each digest is left before rows are moved, and again after.
        missed = wanted.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")
        cache.append(encode_counts(missed, tokenizer), version)
        known = scratch.keep(distinct.join(cache.read(version), "digest"))
        total = rows.count()
        counted = join_counted(rows, known, "digest", "n_rows", total)
        return materialize(counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
