"""Packing tokenised documents into sequences of one length, independently on every worker.

Each document is cut into pieces of a full, half, quarter, ... sequence.  These lengths are the
reciprocal classes of the capacity: a sequence takes exactly one, two, four, ... pieces of its class
and has no padding.  What a worker has left at its end is joined from large to small, which fills
sequences exactly too, and the last, unfilled one is split into lengths that are powers of two.
"""

from __future__ import annotations

import functools
import json
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lendflow.llm.text import text_column
from lendflow.llm.token_counts import byte_of_char

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KNOWN_CHUNKS = 400_000


class Encoder:
    """Ids of a byte-level tokenizer file whose merges stand in the order of their ids.

    Text is cut before each space that a visible character follows, where no piece can span; most
    chunks recur and are looked up.  An added token of the file that stands in a text is one id.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.added = {x["content"]: np.array([x["id"]], np.uint32) for x in content.get("added_tokens", ())}
        self.between = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        of = byte_of_char()
        ranks = {bytes(of[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in self.added}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def _learn(self, chunk: str) -> bytes:
        if len(self.known) >= _KNOWN_CHUNKS:
            self.known.clear()
        ids = np.array(self.encode(f" {chunk}"), np.uint32).tobytes()
        if len(chunk) < 40:
            self.known[chunk] = ids
        return ids

    def __call__(self, text: str) -> np.ndarray:
        parts = self.between.split(text)
        if len(parts) == 1:
            return self._plain(text)
        return np.concatenate([self.added[x] if i % 2 else self._plain(x) for i, x in enumerate(parts)])

    def _plain(self, text: str) -> np.ndarray:
        first, *chunks = text.split(" ")
        if any(not x or x[0].isspace() for x in chunks):
            return np.array(self.encode(text), np.uint32)
        known, learn = self.known.get, self._learn
        ids = [np.array(self.encode(first), np.uint32).tobytes()]
        ids += [known(x) or learn(x) for x in chunks]
        return np.frombuffer(b"".join(ids), np.uint32)


@functools.lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def piece_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Full sequences, then the binary digits of the rest."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


class Bins:
    """The open sequence of each class on one worker: fewer pieces than twice the capacity are held at any time."""

    def __init__(self, worker: int, capacity: int) -> None:
        self.capacity, self.next_id = capacity, worker << 32
        self.open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        offsets = np.cumsum([0, *(x[2] for x in pieces)]).tolist()
        self.next_id += 1
        return [(*piece, self.next_id - 1, offset) for piece, offset in zip(pieces, offsets)]

    def add(self, piece: tuple) -> list[tuple]:
        """piece: any tuple whose third entry is the length.  Returns what this piece completes."""
        pieces = self.open.setdefault(piece[2], [])
        pieces.append(piece)
        return self._close(self.open.pop(piece[2])) if len(pieces) * piece[2] == self.capacity else []

    def finish(self) -> list[tuple]:
        out: list[tuple] = []
        rest = [piece for size in sorted(self.open, reverse=True) for piece in self.open[size]]
        while rest:
            left = sum(x[2] for x in rest)
            size = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
            taken = int(np.searchsorted(np.cumsum([x[2] for x in rest]), size)) + 1
            out += self._close(rest[:taken])
            rest = rest[taken:]
        self.open = {}
        return out


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row for each piece: `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset`, `ids`.

    A document's ids end with END_OF_DOCUMENT; a null or empty text is that id alone.  Rows with equal
    or null doc_id are packed like any others.  `capacity` is a power of two; a sequence shorter than it
    has a power of two as its length.  `tokenizer` is a path that all machines can read.  `ids` is left
    out unless `with_ids`.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(
        "start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, sequence_id long, offset long")])

    target = to_arrow_schema(schema)

    def run(batches):
        encode, bins = _encoder(tokenizer), Bins(TaskContext.get().partitionId(), capacity)

        def rows(out):
            columns = zip(*out) if out else [[]] * 8
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(map(list, columns), target)], schema=target)

        out: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), capacity):
                    piece = ids[start : start + length]
                    out += bins.add((doc_id, start, length, zlib.crc32(piece), len(ids), piece.view(np.int32) if with_ids else None))
                    start += length
                if len(out) > 20_000:
                    yield rows(out)
                    out = []
        yield rows(out + bins.finish())

    packed = docs.select("doc_id", F.col("text")).mapInArrow(run, schema)
    return packed if with_ids else packed.drop("ids")
