"""The best documents for each query text, by the terms they share.

A document is a vector of impacts: for each term, its rarity times a saturating function of how often the
document has it.  A score is the sum of impacts over a query's terms.  Each task takes its vectors from long
to short in buckets.  By the Cauchy-Schwarz inequality the longest vector of a bucket bounds all its scores, so
most buckets drop out for most queries once good documents are known.  Inside a bucket, the coordinates of
rare terms are summed exactly and the rest is bounded by its length; only documents that may still
enter a query's best are scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lendflow.llm.text import BYTE_VALUES, cut_lineage, map_texts, span_hashes, utf8, word_bounds

#: Bytes of terms: letters, digits and everything beyond ASCII.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

BUCKET = 512
#: Queries compared with a bucket at a time, which bounds the size of the tables they share.
QUERIES = 256
#: Terms of documents scored at once.
TERMS = 1 << 20
#: The memory that the queries' text may need in each worker.
LARGEST_QUERIES = 64 << 20


@dataclass(frozen=True)
class Queries:
    """Some queries over terms numbered 0 up: a row of term counts each, and what bounds their scores."""

    first: int
    terms: np.ndarray
    counts: np.ndarray
    rare: np.ndarray

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """The length of each query, and of its part in common terms."""
        squares = self.counts.astype(float) ** 2
        return np.sqrt(squares.sum(1)), np.sqrt(squares[:, ~self.rare].sum(1))


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each term, and for each text the number of terms before it."""
    starts, ends, first = word_bounds(data, offsets, IN_TERM)
    return span_hashes(BYTE_VALUES[LOWER[data]], starts, ends), first


def term_vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """`kept.doc_id`, `n` terms of each document, and those with a hash in `known` (by place there) with their counts."""
    def work(rows, data, offsets):
        hashes, first = hashed_terms(data, offsets)
        place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        hit = np.flatnonzero(known[place] == hashes) if len(known) else np.zeros(0, int)
        owner = np.searchsorted(first, hit, "right") - 1
        pairs, counts = np.unique(owner * max(len(known), 1) + place[hit], return_counts=True)
        owner, terms = np.divmod(pairs, max(len(known), 1))
        cuts = np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int32))) for x in (terms, counts)]
        return np.diff(first).astype(np.int64), *lists

    return map_texts(docs, "n long, terms array<int>, counts array<int>", work)


def impacts(counts: np.ndarray, weights: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whole-numbered impacts of terms that occur `counts` times in texts of relative `size`."""
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 12 * size))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of several ranges, and for each the number of its range."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(owner)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths), owner


class Best:
    """The best rows so far of a set of queries, at most `limit` each."""

    def __init__(self, queries: int, limit: int):
        self.limit, self.floor = limit, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        """Take in new scores; ties go to the smaller document."""
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = (rank < self.limit) & (score > 0)
        full = keep & (rank == self.limit - 1)
        self.query, self.score, self.doc = query[keep], score[keep], doc[keep]
        self.floor[query[full]] = score[full]


def search_bucket(queries: Queries, best: Best, docs: np.ndarray, cuts: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
    """Score a bucket's documents, whose impacts lie between `cuts`, wherever they may enter the best."""
    owner = np.repeat(np.arange(len(docs)), np.diff(cuts))
    squares = values.astype(float) ** 2
    whole, common = queries.lengths()
    longest = math.sqrt(np.bincount(owner, squares, len(docs)).max(initial=0))
    # The margin covers rounding of the bounds, never of scores.
    alive = np.flatnonzero(whole * longest * 1.000001 >= best.floor)
    if not len(alive):
        return
    rare = queries.rare[terms]
    exact = np.zeros((len(docs), len(queries.terms)), np.float32)
    exact[owner[rare], terms[rare]] = values[rare]
    rest = np.sqrt(np.bincount(owner[~rare], squares[~rare], len(docs)))
    columns = np.flatnonzero(queries.rare)
    bound = queries.counts[np.ix_(alive, columns)].astype(np.float32) @ exact[:, columns].T + common[alive, None] * rest
    query, doc = np.nonzero(bound * 1.0001 >= best.floor[alive, None])
    query = alive[query]
    # Long documents have many terms: no more than `TERMS` of them are laid out at once.
    lengths = np.diff(cuts)[doc]
    done = np.cumsum(lengths) // TERMS
    for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(done)) + 1) if len(doc) else ():
        place, pair = _spread(cuts[doc[part]], lengths[part])
        products = queries.counts[query[part][pair], terms[place]] * values[place]
        score = np.add.reduceat(products, np.cumsum(lengths[part]) - lengths[part])
        best.add(query[part], score, docs[doc[part]])


def rank_documents(docs: DataFrame, items: DataFrame, limit: int = 20) -> DataFrame:
    """`item_id`, `rank` from 1, `doc_id` and `score` of the `limit` best documents with a term of each item.

    Terms are runs of letters and digits, with A-Z in lower case.  Equal scores rank by ascending doc_id, null last.
    Null texts have no terms.  Each of several rows with one item_id, or one doc_id, counts for itself.  Long texts are
    read whole.  The items are held by every worker and may have `LARGEST_QUERIES` bytes of text.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > LARGEST_QUERIES:
        raise ValueError(f"items hold {size} bytes of text; search in parts of at most {LARGEST_QUERIES}")
    asked = items.select("item_id", "text").toArrow()
    hashes, first = hashed_terms(*utf8(asked.column("text").combine_chunks()))
    known = np.unique(hashes)
    vectors = cut_lineage(term_vectors(docs, known))
    total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, all_terms = total[0], total[1] or 1
    frequency = np.zeros(len(known), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in frequency.tolist()], np.int64)
    blocks = _blocks(np.searchsorted(known, hashes), first, frequency)

    def search(batches):
        best = [Best(len(x.counts), limit) for x in blocks]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            lengths = batch.column("n").to_numpy()
            cuts = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
            terms, counts = (batch.column(x).flatten().to_numpy() for x in ("terms", "counts"))
            owner = np.repeat(np.arange(len(ids)), np.diff(cuts))
            values = impacts(counts.astype(np.int64), weights[terms], (75 + 25 * lengths * documents // all_terms)[owner])
            for block, found in zip(blocks, best):
                place = np.minimum(np.searchsorted(block.terms, terms), len(block.terms) - 1)
                mine = np.flatnonzero((block.terms[place] == terms) & (values > 0))
                norms = np.bincount(owner[mine], values[mine].astype(float) ** 2, len(ids))
                order = np.argsort(-norms, kind="stable")[: np.count_nonzero(norms)]
                ends = np.searchsorted(owner[mine], np.arange(len(ids) + 1))
                for at in range(0, len(order), BUCKET):
                    rows = order[at : at + BUCKET]
                    picked, _ = _spread(ends[rows], np.diff(ends)[rows])
                    picked = mine[picked]
                    search_bucket(block, found, ids[rows], np.concatenate([[0], np.cumsum(np.diff(ends)[rows])]), place[picked], values[picked])
        for block, found in zip(blocks, best):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found.query + block.first, found.doc, found.score)], ["item", "doc_id", "score"])

    found = vectors.select(F.col("kept.doc_id").cast("long").alias("doc_id"), "n", "terms", "counts").mapInArrow(search, "item long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= limit)
    names = spark.createDataFrame([(i, x) for i, x in enumerate(asked.column("item_id").to_pylist())], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(np.iinfo(np.int64).max)).alias("doc_id"), "score")


def _blocks(terms: np.ndarray, first: np.ndarray, frequency: Sequence[int]) -> list[Queries]:
    """The queries in blocks; a block's rare terms are the rarer half of those it has."""
    blocks = []
    for at in range(0, len(first) - 1, QUERIES):
        cuts = first[at : at + QUERIES + 1]
        used, place = np.unique(terms[cuts[0] : cuts[-1]], return_inverse=True)
        if len(used):
            counts = np.zeros((len(cuts) - 1, len(used)), np.int64)
            np.add.at(counts, (np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), place), 1)
            blocks.append(Queries(at, used, counts, frequency[used] <= np.median(frequency[used])))
    return blocks
