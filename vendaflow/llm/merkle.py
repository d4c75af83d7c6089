"""A manifest that proves what a dataset held: one digest tree over all documents.

Every document has a digest.  Those of one source, in the order of their ids,
are hashed together in runs of sixteen until one is left, and the digests of the
sources likewise give the root.  A document belongs to the dataset if its digest
and those of its neighbours on the way up lead to the same root.

A parent keeps a copy of its hash state from before each child.  To put another
digest in a child's place, the state before it is resumed and only the new digest
and its right-hand neighbours are hashed.

The tree is built in blocks of three levels, so a task holds 4096 digests at most,
however large a source is.  States cannot leave a task.  For the levels above its
block, a task therefore gets the digests on either side of the path and hashes the
left-hand ones once for all documents of the block."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaflow.llm.scratch import Scratch
from vendaflow.operators.ordinal import with_sorted_position
from vendaflow.session import materialize

RUN = 16
BLOCK_LEVELS = 3
BROADCAST_ROWS = 10_000

NODES = "tree string, position long, size long, digest string"
# ``lefts`` and ``rights``: the neighbours on each level above a node, from below.
PATHS = "tree string, position long, lefts array<string>, rights array<string>, subroot string, root string"


def document_digest(text: str = "text", doc_id: str = "doc_id") -> Column:
    """SHA-256 (lower-case hex) of a document's id, source, language, length and text.

    Each value is preceded by its length in bytes and a colon, so no two documents
    are spelled alike; a null is a single hyphen."""
    parts = []
    for name in (doc_id, "source", "lang", "n_chars", text):
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Subtree:
    """Up to ``height`` levels above some neighbouring nodes of a tree that has ``size`` in all."""

    def __init__(self, digests: list[str], size: int, height: int):
        self.levels = [[d.encode() for d in digests]]
        self.states: list[list] = []
        while size > 1 and len(self.states) < height:
            children, parents, states = self.levels[-1], [], []
            for first in range(0, len(children), RUN):
                state = sha256()
                for child in children[first:first + RUN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)
            size = -(-size // RUN)
        self.top = self.levels[-1][0].decode()

    def neighbours(self, place: int) -> list[tuple[bytes, bytes]]:
        """What stands to the left and right of a node and of each parent, from below."""
        found = []
        for children in self.levels[:-1]:
            first = place - place % RUN
            found.append((b"".join(children[first:place]), b"".join(children[place + 1:first + RUN])))
            place //= RUN
        return found

    def replace(self, place: int, digest: bytes, neighbours: list[tuple[bytes, bytes]]) -> bytes:
        """The top digest if a node had another digest."""
        for states, (_, right) in zip(self.states, neighbours):
            state = states[place].copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
            place //= RUN
        return digest


def _block(height: int) -> Column:
    return F.floor(F.col("position") / RUN ** height).cast("long").alias("_block")


def _parents(nodes: DataFrame, height: int) -> DataFrame:
    """The tops of all blocks of ``nodes``, as the nodes of the next stage."""

    def top(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block["size"][0].as_py()
        return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "size": [-(-size // RUN ** height)],
                         "digest": [Subtree(block["digest"].to_pylist(), size, height).top]})

    return nodes.groupBy("tree", _block(height)).applyInArrow(top, NODES)


def _paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The paths of ``nodes``, given those of their blocks."""

    def lengthen(block: pa.Table, path: pa.Table) -> pa.Table:
        block, path = block.sort_by("position"), path.to_pylist()[0]
        tree = Subtree(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        steps = [tree.neighbours(i) for i in range(len(block))]
        texts = pa.list_(pa.string())
        return pa.table({"tree": block["tree"], "position": block["position"],
                         "lefts": pa.array([[left.decode() for left, _ in s] + path["lefts"] for s in steps], texts),
                         "rights": pa.array([[right.decode() for _, right in s] + path["rights"] for s in steps], texts),
                         "subroot": pa.array([path["subroot"]] * len(block), pa.string()),
                         "root": [path["root"]] * len(block)})

    return (nodes.groupBy("tree", _block(height))
            .cogroup(above.groupBy("tree", F.col("position").alias("_block"))).applyInArrow(lengthen, PATHS))


def _stages(nodes: DataFrame, largest: int, height: int, scratch: Scratch) -> list[DataFrame]:
    """``nodes`` and all stages above them, up to one node a tree."""
    stages = [nodes]
    while largest > 1:
        stages.append(scratch.keep(_parents(stages[-1], height)))
        largest = -(-largest // RUN ** height)
    return stages


def prove_documents(leaves: DataFrame, copy: str = "leaf", height: int = BLOCK_LEVELS) -> DataFrame:
    """Follow every document's digest up to the root of the dataset.

    ``leaves`` has ``doc_id, source, leaf`` and may have the digest of each document
    as found in a copy of the dataset, in the column ``copy``.  Returned per row:

    - ``doc_id, leaf``; ``subroot`` and ``root``, the digests of its source and of all;
    - ``proof_sha256``: a hash of all neighbours on the way up;
    - ``folded_root``: the root that the copy's digest and these neighbours give;
    - ``verified``: whether that is the root, so whether the copy is unchanged.

    A task holds blocks of ``height`` levels, which does not change the result.

    A null source comes before all others and a null id before all ids; rows with
    the same id follow in the order of their digests.  No rows give no rows."""
    with Scratch(leaves.sparkSession, "manifest") as scratch:
        # Ids are spread over tasks by the last column where whole rows are repeated.
        order = F.struct("doc_id", "leaf", F.col(copy).alias("copy"), F.monotonically_increasing_id().alias("row"))
        rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
                             order.alias("at"))
        placed = with_sorted_position(rows, ["tree"], "at").select(
            "tree", "position", "at.doc_id", F.col("at.leaf").alias("digest"), "at.copy")
        placed = scratch.keep(placed)
        sizes = placed.groupBy("tree").agg((F.max("position") + 1).alias("size"))
        sizes = scratch.keep(with_sorted_position(sizes.withColumn("all", F.lit("")), ["all"], "tree", "rank"))
        count, largest = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
        documents = placed.join(F.broadcast(sizes.select("tree", "size")) if count <= BROADCAST_ROWS
                                else sizes.select("tree", "size"), "tree")

        inner = _stages(documents, largest or 0, height, scratch)
        sources = (inner[-1].select("tree", "digest").join(sizes, "tree")
                   .select(F.lit("").alias("tree"), F.col("rank").alias("position"), F.lit(count).cast("long").alias("size"),
                           "digest", F.col("tree").alias("name")))
        outer = _stages(scratch.keep(sources), count, height, scratch)

        none = F.array().cast("array<string>")
        paths = outer[-1].select("tree", "position", none.alias("lefts"), none.alias("rights"),
                                 F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
        for nodes in reversed(outer[:-1]):
            paths = scratch.keep(_paths(nodes, paths, height))
        paths = (outer[0].select("position", "digest", "name").join(paths, "position")
                 .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "lefts", "rights",
                         F.col("digest").alias("subroot"), "root"))
        for nodes in reversed(inner[1:-1]):
            paths = scratch.keep(_paths(nodes, paths, height))
        return materialize(_proofs(documents, paths, height))


def _proofs(documents: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """One row for every document, given the paths of their blocks."""
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def prove(block: pa.Table, path: pa.Table) -> pa.Table:
        block, path = block.sort_by("position"), path.to_pylist()[0]
        tree = Subtree(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        higher = [(sha256(left.encode()), right.encode()) for left, right in zip(path["lefts"], path["rights"])]
        rest = "".join(left + right for left, right in zip(path["lefts"], path["rights"])).encode()
        proofs, roots = [], []
        for place, copy in enumerate(block["copy"].to_pylist()):
            neighbours = tree.neighbours(place)
            proofs.append(sha256(b"".join(left + right for left, right in neighbours) + rest).hexdigest())
            digest = tree.replace(place, copy.encode(), neighbours)
            for before, right in higher:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            roots.append(digest.decode())
        return pa.table({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": [path["subroot"]] * len(block),
                         "root": [path["root"]] * len(block), "proof_sha256": proofs, "folded_root": roots,
                         "verified": [r == path["root"] for r in roots]})

    return (documents.groupBy("tree", _block(height))
            .cogroup(above.groupBy("tree", F.col("position").alias("_block")))
            .applyInArrow(prove, f"doc_id {doc_id}, leaf string, subroot string, root string, proof_sha256 string, "
                                 "folded_root string, verified boolean"))
