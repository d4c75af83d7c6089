"""Fill-in-the-middle examples: texts cut at line ends and put in another order.

A model learns to fill a gap from texts whose middle comes last, after markers:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Many texts are rearranged at once.  Their bytes lie end to end in one array.  Each
part moves by a fixed distance, so only the first byte of a part is given the change
of distance; a running sum then gives every byte its own, and all are moved in one
step.  To restore a text, the same distances are used the other way round."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vendaflow.llm.schemas import extended
from vendaflow.llm.words import Block, text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKER = len(PREFIX)
SLICE = 1 << 19     # bytes moved at a time, so that a long text needs little more than itself
FORMS = np.array(["plain", "psm", "spm"])
ADDED = "fim_lines long, fim_form string, fim_prefix_chars long, fim_middle_chars long, fim_text string"


def move(source: np.ndarray, target: np.ndarray, starts: np.ndarray, places: np.ndarray, back: bool = False) -> None:
    """Copy the parts of ``source`` that begin at ``starts`` to ``places`` in ``target``.

    Parts follow one another without gaps, the first at 0.  With ``back``, bytes are
    taken from ``places`` in ``source`` and put at ``starts`` in ``target``."""
    length = len(target) if back else len(source)
    distances = places - starts
    changes = np.diff(distances, prepend=0)
    carried = 0
    for begin in range(0, length, SLICE):
        end = min(begin + SLICE, length)
        first, last = np.searchsorted(starts, [begin, end])
        change = np.zeros(end - begin, np.int64)
        np.add.at(change, starts[first:last] - begin, changes[first:last])   # empty parts share their start
        change[0] += carried
        moved = np.cumsum(change)
        carried = moved[-1]
        moved += np.arange(begin, end)
        if back:
            target[begin:end] = source[moved]
        else:
            target[moved] = source[begin:end]


def marked(data: np.ndarray) -> np.ndarray:
    """Where a marker begins."""
    if len(data) < MARKER:
        return np.zeros(0, np.int64)
    inner = data[1:-1]
    return np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2])
                          & ((inner == PREFIX[1]) | (inner == SUFFIX[1]) | (inner == MIDDLE[1])))


def _draws(keys: list, seed: int) -> np.ndarray:
    """Four numbers for each key: two cuts, whether to rearrange, and the order."""
    digests = b"".join(sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16] for k in keys)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def _characters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Characters of the parts that begin at ``starts`` and follow one another."""
    first_bytes = np.append((data & 0xC0) != 0x80, False)
    counts = np.add.reduceat(first_bytes, starts, dtype=np.int64)
    return np.where(np.diff(starts, append=len(data)) > 0, counts, 0)


def rearrange(block: Block, draws: np.ndarray, percent: int, spm_percent: int) -> list[pa.Array]:
    """The five new columns for the texts of a block."""
    data, bounds = block.data, block.bounds
    # A line ends after each line feed, and where a text ends without one.
    feeds = np.flatnonzero(data == ord("\n")) + 1
    upto = np.searchsorted(feeds, bounds, "right")
    starts, stops = bounds[:-1], bounds[1:]
    whole = np.zeros(len(starts), np.int64)
    filled = stops > starts
    whole[filled] = data[stops[filled] - 1] != ord("\n")
    before = upto[:-1]
    # A feed that ends the text before is counted there, not here.
    n = upto[1:] - before + whole

    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    ends = np.append(feeds, 0)
    cut = [np.where(c == 0, starts, np.where(c == n, stops, ends[np.minimum(before + c - 1, len(feeds))])) for c in cuts.T]

    found = marked(data)
    owner = np.searchsorted(stops, found, "right")
    plain = ~filled | (draws[:, 2] % 100 >= percent)
    plain[owner[found + MARKER <= stops[owner]]] = True
    spm = ~plain & (draws[:, 3] % 100 < spm_percent)

    sizes = stops - starts + np.where(plain, 0, 3 * MARKER)
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], np.uint8)
    prefix, middle, suffix = cut[0] - starts, cut[1] - cut[0], stops - cut[1]
    at = out_bounds[:-1]
    prefix_at = np.where(plain, at, np.where(spm, at + 2 * MARKER + suffix, at + MARKER))
    suffix_at = np.where(plain, at + prefix + middle, np.where(spm, at + MARKER, at + 2 * MARKER + prefix))
    middle_at = np.where(plain, at + prefix, at + 3 * MARKER + prefix + suffix)
    move(data, out, np.stack([starts, *cut], 1).ravel(), np.stack([prefix_at, middle_at, suffix_at], 1).ravel())
    for marker, place in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        out[(place[~plain] - MARKER)[:, None] + np.arange(MARKER)] = np.frombuffer(marker, np.uint8)

    chars = _characters(data, np.stack([starts, *cut], 1).ravel()).reshape(-1, 3)
    return [pa.array(n), pa.array(FORMS[np.where(plain, 0, np.where(spm, 2, 1))]),
            pa.array(chars[:, 0], mask=plain), pa.array(chars[:, 1], mask=plain), _strings(out, out_bounds)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                   spm_percent: int = 50) -> DataFrame:
    """Add the rearranged text and how it was made to every row.

    ``fim_text``, ``fim_form``; ``fim_lines``, the number of lines; and the characters
    of prefix and middle, null for plain texts.  Columns of these names are replaced.

    Cuts, form and order follow from ``seed`` and the key alone.  ``percent`` of the
    texts are rearranged, ``spm_percent`` of these with the suffix first.  Texts that
    are empty or hold a marker stay plain.  A null text is an empty one."""
    names = [c.split()[0] for c in ADDED.split(", ")]
    docs = docs.drop(*names)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for block in text_blocks(batch.column(text).fill_null("")):
                part = batch.slice(block.first, block.last - block.first)
                added = rearrange(block, _draws(part.column(key).to_pylist(), seed), percent, spm_percent)
                yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, *names])

    return docs.mapInArrow(batches, extended(docs, ADDED))


def join_parts(block: Block, forms: np.ndarray) -> pa.Array:
    """The texts from which those of a block were made."""
    data, bounds = block.data, block.bounds
    starts, stops = bounds[:-1], bounds[1:]
    plain, spm = forms == "plain", forms == "spm"
    # Rearranged texts hold three markers each, in the order that their form gives.
    found = marked(data)
    owner = np.searchsorted(stops, found, "right")
    found = found[~plain[owner] & (found + MARKER <= stops[owner])].reshape(-1, 3)
    places = np.repeat(starts[:, None], 3, axis=1)
    places[~plain] = found + MARKER
    first, second, middle_at = places.T
    prefix_at, suffix_at = np.where(spm, second, first), np.where(spm, first, second)
    prefix = np.where(plain, 0, np.where(spm, middle_at, second) - MARKER - prefix_at)
    middle = np.where(plain, 0, stops - middle_at)
    sizes = stops - starts - np.where(plain, 0, 3 * MARKER)
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], np.uint8)
    begins = np.stack([out_bounds[:-1], out_bounds[:-1] + prefix, out_bounds[:-1] + prefix + middle], 1)
    move(data, out, begins.ravel(), np.stack([prefix_at, middle_at, suffix_at], 1).ravel(), back=True)
    return _strings(out, out_bounds)


def restore_texts(examples: DataFrame, text: str = "fim_text", form: str = "fim_form") -> DataFrame:
    """Add ``restored``, the text that an example was made from, to every row.

    A row without a form is taken as a plain text, a null text as an empty one."""
    examples = examples.drop("restored")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for block in text_blocks(batch.column(text).fill_null("")):
                part = batch.slice(block.first, block.last - block.first)
                forms = part.column(form).fill_null("plain").to_numpy(zero_copy_only=False).astype(str)
                yield pa.RecordBatch.from_arrays([*part.columns, join_parts(block, forms)],
                                                 names=[*part.schema.names, "restored"])

    return examples.mapInArrow(batches, extended(examples, "restored string"))
