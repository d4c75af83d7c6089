"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The search keeps scores and back-pointers only for a window as long as the
longest piece.  Whenever all paths that can still win pass through one
boundary, the ids up to there are final and are handed out.  No piece holds a
space after another character, so paths always meet where a word begins; the
ids of such stretches are remembered and reused.

Short stretches that a batch of texts brings anew are searched together: all move on
by one character at a time, each with its own window."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from vendaflow.llm.schemas import extended
from vendaflow.llm.words import list_array

SPACE = "▁"
REMEMBERED = 500_000      # stretches
SHORT = 40                # characters of a stretch that is searched together with others
CHUNK_CHARS = 256


def read_model(spark, path: str) -> bytes:
    """The content of a model file, by Spark's own reader."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class Trie:
    """The pieces letter by letter, to look up many beginnings at once.

    A node is reached from its parent by one character.  Both together are its key, which
    has a place in the first table or, where that is taken, in the second."""

    _SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        beginnings = sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)}, key=len)
        nodes = {"": 0} | {b: i for i, b in enumerate(beginnings, 1)}
        self.scores = np.array([math.nan] + [pieces.get(b, (math.nan,))[0] for b in beginnings])
        self.ids = np.array([-1] + [pieces.get(b, (0, -1))[1] for b in beginnings], np.int32)
        self.keys = np.array([2**63] + [self._key(nodes[b[:-1]], ord(b[-1])) for b in beginnings], np.uint64)
        self.longest = len(beginnings[-1])
        numbers = np.arange(len(self.keys), dtype=np.int32)
        self.first = np.zeros(1 << 20, np.int32)
        self.first[self._place(self.keys, self._SPREAD, 44)] = numbers
        left = numbers[self.first[self._place(self.keys, self._SPREAD, 44)] != numbers]
        spreads = np.random.default_rng(1)
        while True:
            self.spread = spreads.integers(2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            places = self._place(self.keys[left], self.spread, 44)
            if len(np.unique(places)) == len(left):
                break
        self.second = np.zeros(1 << 20, np.int32)
        self.second[places] = left

    @staticmethod
    def _key(node, character):
        return (node << 21) + character

    @staticmethod
    def _place(keys: np.ndarray, spread: np.uint64, bits: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(19))) * spread) >> np.uint64(bits)

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The nodes reached by one more character; 0 where no piece begins so."""
        keys = self._key(nodes, characters)
        found = self.first[self._place(keys, self._SPREAD, 44)]
        missed = np.flatnonzero(self.keys[found] != keys)
        other = self.second[self._place(keys[missed], self.spread, 44)]
        found[missed] = np.where(self.keys[other] == keys[missed], other, 0)
        return found

    def search(self, stretches: list[str]) -> list[bytes | None]:
        """Ids (as bytes) on the best path through each stretch, the longest stretch first.

        None where a character is no piece."""
        sizes = np.array([len(s) for s in stretches], np.int64)
        text = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts = np.cumsum(sizes) - sizes
        # Boundaries lie between characters, one more than these in each stretch.
        bounds = starts + np.arange(len(sizes))
        best = np.full(len(text) + len(sizes), -math.inf)
        best[bounds] = 0
        taken, ids = np.zeros(len(best), np.int64), np.full(len(best), -1, np.int32)
        for at in range(sizes.max(initial=0)):
            lanes = np.arange(np.searchsorted(-sizes, -at, "left"))
            nodes = np.zeros(len(lanes), np.uint64)
            for length in range(1, self.longest + 1):
                lanes = lanes[:np.searchsorted(lanes, np.searchsorted(-sizes, -(at + length), "right"))]
                found = self.step(nodes[:len(lanes)], text[starts[lanes] + (at + length - 1)])
                going = np.flatnonzero(found)
                if not len(going):
                    break
                lanes, found = lanes[going], found[going]
                nodes = found.astype(np.uint64)
                whole = np.flatnonzero(self.ids[found] >= 0)
                ends = bounds[lanes[whole]] + (at + length)
                gains = best[ends - length] + self.scores[found[whole]]
                better = gains > best[ends]
                ends = ends[better]
                best[ends], taken[ends], ids[ends] = gains[better], length, self.ids[found[whole[better]]]
        # Follow all paths back from their ends, and keep the ids that they pass.
        passed = np.zeros(len(best), bool)
        single = self.ids[self.step(np.zeros(len(text), np.uint64), text)] >= 0
        complete = np.logical_and.reduceat(single, starts) if len(sizes) else np.zeros(0, bool)
        ends = (bounds + sizes)[complete]
        while len(ends):
            passed[ends] = True
            ends = ends - taken[ends]
            ends = ends[best[ends] < 0]
        counts = np.append(0, np.cumsum(passed))
        flat = ids[passed].tobytes()
        first, last = 4 * counts[bounds], 4 * counts[bounds + sizes + 1]
        return [flat[a:b] if c else None for a, b, c in zip(first.tolist(), last.tolist(), complete.tolist())]


class PieceModel(dict):
    """A vocabulary with encoder and decoder; the mapping itself remembers the
    ids (as bytes) of stretches already encoded.

    Scores of a unigram model are used as they are.  A BPE model has ranks
    instead; a piece of rank r then scores -log(r + 2), as frequencies fall
    with the rank."""

    def __init__(self, model: bytes):
        super().__init__()
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.surface = [processor.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.surface[i][3:5], 16): i for i in ids if processor.is_byte(i)}
        normal = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)
                                         or processor.is_unused(i))]
        scores = {i: processor.get_score(i) for i in normal}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            scores = {i: -math.log(2 - s) for i, s in scores.items()}
        self.pieces = {self.surface[i]: (scores[i], i) for i in normal}
        # Beginnings of pieces that are no pieces themselves have an empty entry.
        self.known = {p[:k]: () for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.longest = max(map(len, self.pieces))
        self.fallback = min(scores.values()) - 10
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces) or len(self.byte_ids) < 256:
            raise ValueError("the model needs byte pieces, and spaces only at the beginning of pieces")
        self.output = [self.surface[i].replace(SPACE, " ").encode() if i in scores else b"" for i in ids]
        for value, i in self.byte_ids.items():
            self.output[i] = bytes([value])

        self.trie = Trie(self.pieces)
        # Paths also meet on both sides of a line feed, if no piece has one.
        feed = "" if any("\n" in p for p in self.pieces) else "\n"
        self.stretch = re.compile(f"{SPACE}*[^{SPACE}{feed}]+|{SPACE}+" + f"|{feed}" * bool(feed))

    def stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Ids of a text that arrives in chunks, each as soon as it is certain.

        A character that no piece covers is spelled in byte pieces.  Where paths
        stay apart for long, as in one letter repeated, the search looks for a
        common boundary ever more rarely, so time stays linear in the text."""
        known, longest = self.known, self.longest
        # All of these begin at the last boundary that was handed out.
        text, best, back, at, due = "", [0.0], [(0, 0)], 0, 2 * longest
        for chunk in chain(chunks, [None]):
            if chunk:
                text += chunk
                best += [-math.inf] * len(chunk)
                back += [(0, 0)] * len(chunk)
            ahead = 1 if chunk is None else longest
            while at + ahead <= len(text):
                score = best[at]
                if not known.get(text[at]):
                    gain = score + self.fallback * len(text[at].encode())
                    if gain > best[at + 1]:
                        best[at + 1], back[at + 1] = gain, (at, -1)
                for end in range(at + 1, min(at + longest, len(text)) + 1):
                    piece = known.get(text[at:end])
                    if piece is None:
                        break
                    if piece and score + piece[0] > best[end]:
                        best[end], back[end] = score + piece[0], (at, piece[1])
                at += 1
                if at >= due:
                    # Follow the latest open end back until all ends agree.
                    ends = {end for end in range(at, min(at + longest, len(text) + 1)) if best[end] > -math.inf}
                    while len(ends) > 1:
                        latest = max(ends)
                        ends.remove(latest)
                        ends.add(back[latest][0])
                    if boundary := ends.pop():
                        yield from self._path(text, back, boundary)
                        text, best, at = text[boundary:], best[boundary:], at - boundary
                        back = [(start - boundary, i) for start, i in back[boundary:]]
                    due = 2 * max(at, longest)
        yield from self._path(text, back, at)

    def _path(self, text: str, back: list[tuple[int, int]], end: int) -> list[int]:
        """Ids on the best path to ``end``."""
        found: list[int] = []
        while end > 0:
            start, i = back[end]
            if i >= 0:
                found.append(i)
            else:
                found += [self.byte_ids[b] for b in reversed(text[start].encode())]
            end = start
        return found[::-1]

    def _search(self, stretch: str) -> bytes:
        # In chunks, since the search copies what lies ahead whenever it hands out ids.
        chunks = [stretch[i:i + CHUNK_CHARS] for i in range(0, len(stretch), CHUNK_CHARS)]
        return np.fromiter(self.stream(chunks), np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  A space is put before it; an own U+2581 is spelled in bytes."""
        marker = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        cut = [[self.stretch.findall(part.replace(" ", SPACE)) for part in (" " + text).split(SPACE)] if text else []
               for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = {stretch for parts in cut for part in parts for stretch in part if stretch not in self}
        short = sorted((s for s in new if len(s) <= SHORT), key=len, reverse=True)
        self.update(zip(short, self.trie.search(short)))
        self.update((s, self._search(s)) for s in new if s not in self or self[s] is None)
        found = [np.frombuffer(marker.join(b"".join(map(self.__getitem__, part)) for part in parts), np.int32)
                 for parts in cut]
        for stretch in new:
            if len(stretch) > SHORT:
                del self[stretch]
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def loaded(model: bytes) -> PieceModel:
    """The model of this process, which tasks share one after the other."""
    return PieceModel(model)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row; null and empty texts have no tokens.

    A column of that name is replaced."""
    docs = docs.drop("token_ids")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)
        for batch in source:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = pieces.encode([t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, list_array(ids, pa.int32())],
                                                 names=[*part.schema.names, "token_ids"])

    return docs.mapInArrow(batches, extended(docs, "token_ids array<int>"))


def decode_tokens(tokens: DataFrame, model: bytes, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the ids; null ids give an empty text."""
    tokens = tokens.drop("decoded")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)
        for batch in source:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(ids).fill_null([])
                numbers = lists.flatten().to_numpy()
                ends = np.cumsum(lists.value_lengths().to_numpy())
                texts = [pieces.decode(x.tolist()) for x in np.split(numbers, ends)[:len(ends)]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "decoded"])

    return tokens.mapInArrow(batches, extended(tokens, "decoded string"))
