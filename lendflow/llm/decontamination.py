"""Benchmark text inside documents, found by one automaton over all windows of the benchmark."""

from __future__ import annotations

import functools

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from lendflow.llm.text import cut_lineage, map_texts

WINDOW_WORDS = 13
#: Benchmark text that one automaton holds; a larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 4 << 20

#: Letters in lower case, digits and all bytes beyond ASCII are kept; the rest separates words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
IS_WORD = np.array([x != 32 for x in NORMAL])


def windows_of(text: str | None, size: int) -> list[tuple[str, int]]:
    """Each window of `size` words as a padded string with its number of words; a shorter text is one window."""
    words = (text or "").encode().translate(NORMAL).split()
    spans = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
    return [(f" {b' '.join(x).decode('latin-1')} ", len(x)) for x in spans]


@functools.lru_cache(1)
def _automaton(items: Broadcast, size: int) -> tuple[ahocorasick.Automaton, list[list[str]]]:
    """One byte is one character here, so an end found is a byte offset."""
    found: dict[str, tuple[int, set]] = {}
    for item, text in items.value:
        for window, words in windows_of(text, size):
            found.setdefault(window, (words, set()))[1].add(item)
    automaton, owners = ahocorasick.Automaton(), []
    for window, (words, ids) in found.items():
        automaton.add_word(window, (words, len(owners)))
        owners.append(sorted(x for x in ids if x is not None))
    if owners:
        automaton.make_automaton()
    return automaton, owners


def _scan(automaton, owners, text: bytes) -> tuple[list[int], list[str]]:
    """First and last byte (exclusive) of each merged hit in the original text, and the items hit."""
    spread = text.translate(NORMAL)
    words = spread.split()
    hits, items = [], set()
    for end, (length, owner) in automaton.iter(f" {b' '.join(words).decode('latin-1')} ") if words and owners else ():
        hits.append((end, length))
        items.update(owners[owner])
    if not hits:
        return [], []
    inside = IS_WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    after = np.cumsum(ends - starts + 1)  # where the space after each word stands in the joined text
    end, length = np.array(hits).T
    last = np.searchsorted(after, end)
    delta = np.zeros(len(starts) + 1, np.int64)
    np.add.at(delta, last - length + 1, 1)
    np.add.at(delta, last + 1, -1)
    covered = np.cumsum(delta[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    return np.stack([starts[edges[::2]], ends[edges[1::2] - 1]], axis=1).reshape(-1).tolist(), sorted(items)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep=("doc_id",), window: int = WINDOW_WORDS,
                        automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """`kept`, `n_words`, `n_hit`, `hits` (start and end bytes in the text, alternately) and `items` of every document.

    A word is hit if it lies in an occurrence of any window of a benchmark item.  Null texts have no
    words.  An item without an id marks words but isn't named.  Repeated items count once.  An empty
    benchmark hits nothing.  The benchmark is read in blocks of at most `automaton_bytes` (a single
    longer item forms its own block); hits of further blocks join those of the blocks before.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // (automaton_bytes // 2) + 1
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    carried = list(keep) if blocks == 1 or "text" in keep else [*keep, "text"]
    found = docs
    for k in range(blocks):
        rows = docs.sparkSession.sparkContext.broadcast([tuple(x) for x in items.where(block == k).collect()])
        again = k > 0

        def work(batch, data, offsets, rows=rows, again=again):
            automaton, owners = _automaton(rows, window)
            raw, out = data.tobytes(), ([], [], [], [])
            before = batch.column("kept").field("before").to_pylist() if again else None
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                hits, ids = _scan(automaton, owners, raw[a:b])
                if again:
                    hits, ids = merged(before[i]["hits"], hits), sorted({*before[i]["items"], *ids})
                text = raw[a:b].translate(NORMAL)
                n_hit = sum(len(text[x:y].split()) for x, y in zip(hits[::2], hits[1::2]))
                for column, value in zip(out, (len(text.split()), n_hit, hits, ids)):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
            return [pa.array(x, kind) for x, kind in zip(out, kinds)]

        result = "n_words long, n_hit long, hits array<int>, items array<string>"
        if not again:
            found = map_texts(found, result, work, carried)
        else:
            before = F.struct("hits", "items").alias("before")
            stored = cut_lineage(found.select(*[F.col("kept")[c].alias(c) for c in carried], before))
            found = map_texts(stored, result, work, [*carried, "before"])
    if blocks > 1:
        found = found.withColumn("kept", F.struct(*[F.col("kept")[c].alias(c) for c in keep]))
    return found


def merged(one: list[int], other: list[int]) -> list[int]:
    """The union of two lists of spans."""
    out: list[int] = []
    for a, b in sorted([*zip(one[::2], one[1::2]), *zip(other[::2], other[1::2])]):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """At least a twentieth of the words is benchmark text."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
