"""Near duplicates by SimHash: fingerprints that differ in a few bits, linked into groups."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from lendflow.llm.components import connected_components
from lendflow.llm.text import cut_lineage, map_texts

MAX_BITS = 4
SEGMENTS = 3
PAIRS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 18

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """A bit is set if more than half of the hashed shingles, repeats included, have it."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: -shingle_words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, keep=("doc_id",)) -> DataFrame:
    """`kept` and the 64-bit `fingerprint` (as a signed long) of every document; null and empty texts have 0."""
    def work(rows, data, offsets):
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return (np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64),)

    return map_texts(docs, "fingerprint long", work, keep)


def segments(width: int = 64, count: int = SEGMENTS) -> list[tuple[int, int]]:
    """(first bit, bits) of each segment."""
    edges = [width * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _forest(one: np.ndarray, other: np.ndarray, group: dict[int, int]) -> list[tuple[int, int]]:
    """The links that join two groups not yet joined; `group` is updated."""
    def root(x):
        while (up := group.setdefault(x, x)) != x:
            group[x] = group[up]
            x = up
        return x

    out = []
    for a, b in zip(one.tolist(), other.tolist()):
        if (x := root(a)) != (y := root(b)):
            group[max(x, y)] = min(x, y)
            out.append((a, b))
    return out


def _bucket_links(max_bits: int):
    """Links among rows sorted by bucket: each probe against the bucket's table entries, in blocks."""
    def links(key, fingerprint, probe):
        table, probes = ~probe, np.flatnonzero(probe)
        keys, prints = key[table], fingerprint[table]
        low, high = np.searchsorted(keys, key[probes], "left"), np.searchsorted(keys, key[probes], "right")
        probes, low, count = probes[high > low], low[high > low], (high - low)[high > low]
        ends, at, group = np.cumsum(count), 0, {}
        while at < len(probes):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            n = count[at:end]
            one = np.repeat(fingerprint[probes[at:end]], n)
            other = prints[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[at:end], n)]
            near = (np.bitwise_count((one ^ other).view(np.uint64)) <= max_bits) & (one != other)
            yield from _forest(one[near], other[near], group)
            at = end

    def run(batches):
        held: list[tuple] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "fingerprint", "probe")))
                if held[0][0][0] == held[-1][0][-1] or sum(len(x[0]) for x in held) < ROWS_AT_ONCE:
                    continue
            if not held:
                return
            columns = [np.concatenate(x) for x in zip(*held)]
            cut = len(columns[0]) if batch is None else int(np.searchsorted(columns[0], columns[0][-1]))
            pairs = np.array([*links(*(x[:cut] for x in columns))], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
            held = [tuple(x[cut:] for x in columns)]

    return run


def _with_end(batches):
    yield from (x for x in batches if x.num_rows)
    yield None


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints with at most `max_bits` differing bits.

    Two such fingerprints differ in at most max_bits // SEGMENTS bits of some segment.  Each enters the
    table under its own segments and looks up all values within that many bits of them.  A bucket
    returns no more links than it has members, however close they are; none that joins two groups is lost.
    """
    own, balls = [], []
    for number, (first, bits) in enumerate(segments()):
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << bits) - 1))
        value = value.bitwiseOR(F.lit(number << 32))
        flips = [sum(1 << x for x in c) for r in range(max_bits // SEGMENTS + 1) for c in itertools.combinations(range(bits), r)]
        own.append(value)
        balls.append(F.transform(F.lit(flips).cast("array<long>"), value.bitwiseXOR))
    table = prints.select("fingerprint", F.explode(F.array(*own)).alias("bucket"), F.lit(False).alias("probe"))
    probes = prints.select("fingerprint", F.explode(F.concat(*balls)).alias("bucket"), F.lit(True).alias("probe"))
    buckets = table.unionByName(probes).repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(_bucket_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS, keep=("doc_id",)) -> DataFrame:
    """`kept`, `fingerprint`, `component` and `component_id` of every document.

    Documents whose fingerprints differ in at most `max_bits` bits are linked; `component` is the
    smallest fingerprint reachable over links and `component_id` the smallest doc_id (null if none there
    has an id).  Equal fingerprints meet before the search, so a group of copies costs no more than one text.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, keep))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("kept.doc_id").alias("first")))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    members = cut_lineage(named.select("fingerprint", "component").join(firsts, "component"))
    return prints.join(members, "fingerprint").select("kept", "fingerprint", "component", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; rows without an id come last.

    Of rows that agree in id and text, one stays.  Rows are told apart by two hashes of both.
    """
    keys = [F.xxhash64("doc_id", "text"), F.xxhash64("text", F.lit(1), "doc_id")]
    marked = docs.select("doc_id", "text", *[k.alias(f"key{i}") for i, k in enumerate(keys)])
    groups = near_duplicates(marked, shingle_words, max_bits, ("doc_id", "key0", "key1"))
    first = F.min(F.struct(F.col("kept.doc_id").isNull().alias("last"), F.col("kept").alias("kept"))).alias("first")
    leaders = groups.groupBy("component").agg(first).select("first.kept.key0", "first.kept.key1")
    whole = docs.select(F.struct("*").alias("row"), *[k.alias(f"key{i}") for i, k in enumerate(keys)])
    return whole.join(leaders, ["key0", "key1"]).dropDuplicates(["key0", "key1"]).select("row.*")
