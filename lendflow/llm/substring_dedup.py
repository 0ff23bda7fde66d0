"""Exact removal of word windows that an earlier document already holds.

Consecutive windows of a document whose smallest gram hash (the minimiser) is the same form one run.
Equal windows have equal minimisers, so only runs of one minimiser have to meet:

1. Runs travel as hashes first.  Minimisers that only one document has drop out; that is most text.
2. Where the same run recurs, all its windows belong to the smallest document that has it.
3. Different runs with one minimiser can still share windows.  From the smallest document that has a
   run, every place of it travels as a packed string of its words to the minimiser's bucket, where
   sorting the windows shows which recur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from lendflow.llm.text import BYTE_VALUES, cut_lineage, span_hashes, text_slices, word_bounds

WINDOW_WORDS = 50
GRAM_WORDS = 10


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(window: int, gram: int):
    """Runs of windows: minimiser, hash of the run's words, document, first word and number of windows."""
    def run(batches):
        for rows, data, offsets in text_slices(batches):
            starts, ends, first = word_bounds(data, offsets)
            if len(starts) < window:
                continue
            words = span_hashes(BYTE_VALUES[data], starts, ends)
            at = np.arange(len(words) - gram + 1)
            least = sliding_min(span_hashes(words, at, at + gram), window - gram + 1)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[: len(least)]
            inside = np.flatnonzero(np.arange(len(least)) + window <= first[doc + 1])
            if not len(inside):
                continue
            least, doc = least[inside], doc[inside]
            begins = np.flatnonzero(np.concatenate([[True], (np.diff(inside) > 1) | (least[1:] != least[:-1])]))
            count = np.diff(np.append(begins, len(inside)))
            at, doc = inside[begins], doc[begins]
            kept = rows.select(["doc_id", "text_hash"]).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[begins].view(np.int64)), pa.array(span_hashes(words, at, at + count + window - 1).view(np.int64)),
                 *kept.columns, pa.array((at - first[doc]).astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["minimiser", "run", "doc_id", "text_hash", "start", "windows"])
    return run


def _packed(window: int):
    """The words of each run listed for a document, as one string for the run's bucket."""
    def run(batches):
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                out += [(x["minimiser"], row["doc_id"], row["text_hash"], x["start"],
                         b" ".join(words[x["start"] : x["start"] + x["windows"] + window - 1])) for x in row["runs"]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["minimiser", "doc_id", "text_hash", "start", "words"])
    return run


def _unpacked(window: int):
    """The windows of packed strings, as 128-bit digests."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for minimiser, doc_id, text_hash, start, words in zip(*(x.to_pylist() for x in batch.slice(at, 500).columns)):
                    ends = [i for i, c in enumerate(words) if c == 32] + [len(words)]
                    begins = [0, *(x + 1 for x in ends[:-1])]
                    out += [(minimiser, xxhash.xxh3_128_digest(words[a:b]), doc_id, text_hash, start + i)
                            for i, (a, b) in enumerate(zip(begins, ends[window - 1 :]))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["minimiser", "window", "doc_id", "text_hash", "start"])
    return run


def _recurring(batches):
    """Of windows sorted by digest and document, those that an earlier document has."""
    last, owner = None, None
    for batch in batches:
        digests, docs = batch.column("window").to_pylist(), batch.column("doc_id").to_pylist()
        later = []
        for digest, doc in zip(digests, docs):
            if digest != last:
                last, owner = digest, doc
            later.append(doc > owner)
        yield batch.select(["doc_id", "text_hash", "start"]).filter(pa.array(later))


def _kept_words(window: int):
    """Every word outside the listed runs of windows."""
    def run(batches):
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                words = (text or "").encode().split()
                n_words = len(words)
                if runs:
                    delta = np.zeros(n_words + 1, np.int64)
                    spans = np.array([(x["start"], x["start"] + x["windows"] + window - 1) for x in runs])
                    np.add.at(delta, spans[:, 0], 1)
                    np.add.at(delta, spans[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(delta[:-1]) == 0)]
                out.append((doc_id, n_words, n_words - len(words), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(list(zip(*out))[1:], (pa.int64(), pa.int64(), pa.string())))],
                names=["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and `kept_text` (words joined by one space) of every document.

    A word goes if any window of `window` words over it also starts in a document with a smaller
    doc_id, judged on the texts as given.  Null texts have no words; texts shorter than a window keep
    all.  Rows without doc_id keep their words and count as nobody's predecessor.  Rows that share a
    doc_id are one document's and never remove each other's words.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    fields = "minimiser long, run long, doc_id long, text_hash long, start int, windows int"
    runs = texts.where("doc_id is not null and text is not null").mapInArrow(_runs(window, gram), fields)
    shared = cut_lineage(runs.groupBy("minimiser").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("run").alias("one"), F.max("run").alias("other"),
    ).where("low < high").select("minimiser", (F.col("one") != F.col("other")).alias("mixed")))
    shared_runs = cut_lineage(runs.join(shared, "minimiser"))
    owners = cut_lineage(shared_runs.groupBy("minimiser", "run", "mixed").agg(F.min("doc_id").alias("owner")))

    copies = shared_runs.join(owners.select("minimiser", "run", "owner"), ["minimiser", "run"]).where(
        "doc_id > owner").select("doc_id", "text_hash", "start", "windows")
    owned = owners.where("mixed").select("minimiser", "run", F.col("owner").alias("doc_id"))
    to_pack = shared_runs.where("mixed").join(owned, ["minimiser", "run", "doc_id"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("minimiser", "start", "windows")).alias("runs"))
    packed = texts.join(to_pack, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "runs")
    windows = (packed.mapInArrow(_packed(window), "minimiser long, doc_id long, text_hash long, start long, words binary")
               .repartition("minimiser").mapInArrow(_unpacked(window), "minimiser long, window binary, doc_id long, text_hash long, start long")
               .sortWithinPartitions("window", "doc_id"))
    partial = windows.mapInArrow(_recurring, "doc_id long, text_hash long, start long").withColumn("windows", F.lit(1))

    removed = copies.unionByName(partial).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return texts.join(removed, ["doc_id", "text_hash"], "left").mapInArrow(
        _kept_words(window), "doc_id long, n_words long, n_removed long, kept_text string")
