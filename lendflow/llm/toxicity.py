"""Toxicity scores of texts after undoing leetspeak, spaced letters and repeated letters.

A disguised word is a noisy message: each character stands for itself or for letters it imitates.
The Viterbi algorithm finds the likeliest original under a character model counted over the whole
corpus.  The restored words are then scored with weights learned from labelled texts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lendflow.llm.decontamination import IS_WORD
from lendflow.llm.simhash import LOWER
from lendflow.llm.text import BYTE_VALUES, map_texts, span_hashes, text_slices, word_bounds

#: Letters that a character imitates.
IMITATES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-probabilities of the channel: a letter replaced by a lookalike, a letter repeated.
REPLACED, REPEATED = math.log(0.05), math.log(0.1)
#: How likely a character between words is this mark; the model tells only that it is none of a word.
MARKS = {"!": math.log(0.02), **dict.fromkeys("@$|+", math.log(0.001))}

#: Classes of the character model: 0 between words, 1 to 26 letters, 27 other letters, 28 digits.
CLASSES = 29
CLASS_OF = np.zeros(256, np.int64)
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[128:], CLASS_OF[48:58] = range(1, 27), range(1, 27), 27, 28

#: At most so many labelled texts are learned from, those with the smallest hashed ids.
LABELLED_TEXTS = 20_000
LARGEST_VOCABULARY = 10_000
FALSE_WORDS = 0.05

_LOWER = np.frombuffer(LOWER, np.uint8)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LOOKALIKE = np.array([chr(b) in IMITATES for b in range(256)])


def character_model(docs: DataFrame) -> np.ndarray:
    """log P(third | first, second) for all triples of character classes, from every text.

    Each task adds up its own triples, so what is shuffled grows with the corpus only through the number of tasks.
    """
    def run(batches):
        counts = np.zeros(CLASSES**3, np.int64)
        for _, data, offsets in text_slices(batches):
            kind = np.insert(CLASS_OF[data], np.repeat(offsets, 2), 0)  # texts stand between two boundaries
            counts += np.bincount((kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["triple", "n"])

    counts = np.ones(CLASSES**3)
    for triple, n in docs.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _apart(low: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, list[str]]]:
    """Text, start, end and parts of each row of three or more letters or lookalikes, single or repeated, that stand apart."""
    starts, ends, first = word_bounds(low, offsets, IS_WORD | _LOOKALIKE)
    if not len(starts):
        return
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    change = np.cumsum(np.diff(low, prepend=low[:1]) != 0)
    single = (_LETTER | _LOOKALIKE)[low[starts]] & (change[starts] == change[ends - 1])
    linked = single[:-1] & single[1:] & (starts[1:] - ends[:-1] == 1) & (text_of[1:] == text_of[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
    letters = np.cumsum(np.append(0, _LETTER[low[starts]]))
    a, b = edges[::2], edges[1::2]
    long = (b - a >= 2) & (letters[b + 1] > letters[a])
    for a, b in zip(a[long].tolist(), b[long].tolist()):
        yield int(text_of[a]), int(starts[a]), int(ends[b]), [low[x:y].tobytes().decode() for x, y in zip(starts[a : b + 1], ends[a : b + 1])]


@dataclass
class Restorer:
    """Decodes disguised words; recurring ones are remembered."""

    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def _options(self, char: str, times: int) -> list[tuple[str, float]]:
        """What a run of one character may have been."""
        if char in IMITATES:
            return [(char * times, MARKS.get(char, 0.0)), *(
                (x * n, times * REPLACED + (0.0 if n == times else REPEATED)) for x in IMITATES[char] for n in range(1, min(times, 2) + 1))]
        if times > 1 and "a" <= char <= "z":
            return [(char * n, 0.0 if n == times else REPEATED) for n in (1, 2)]
        return [(char * times, 0.0)]

    def decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        """The likeliest path through parts and their log-probabilities; the last two characters are the state."""
        best = {(0, 0): (0.0, None)}  # the text is a chain of (before, part)
        for options in [*lattice, [(" ", 0.0)]]:
            after: dict = {}
            for part, cost in options:
                kinds = [int(CLASS_OF[min(ord(c), 128)]) for c in part]
                for (a, b), (score, text) in best.items():
                    total = score + cost
                    for kind in kinds:
                        total += self.model[a, b, kind]
                        a, b = b, kind
                    if (a, b) not in after or after[a, b][0] < total:
                        after[a, b] = (total, (text, part))
            best = after
        chain = max(best.values(), key=lambda x: x[0])[1]
        parts = []
        while chain:
            chain, part = chain
            parts.append(part)
        return "".join(reversed(parts)).strip()

    def word(self, token: str) -> str:
        if token not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[token] = self.decode([self._options(char, len([*same])) for char, same in itertools.groupby(token)])
        return self.known[token]

    def spaced(self, parts: Sequence[str]) -> str:
        """Characters that stood apart, each once or repeated, as letters with the likeliest of the spaces between them."""
        lattice = [[(x + space, cost) for x, cost in self._options(part[0], len(part)) for space in ("", " ")] for part in parts]
        for options, part, before in zip(lattice[1:], parts[1:], parts):
            if part[0] == before[0]:
                options.append(("", REPEATED))
        return self.decode(lattice)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all restored words of the texts, and the text that each belongs to."""
        low = _LOWER[data]
        values = BYTE_VALUES[low]
        starts, ends, first = word_bounds(low, offsets, IS_WORD)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        plain = np.ones(len(starts), bool)
        letter = _LETTER[low]
        odd = _LOOKALIKE[low] & (np.append(letter[1:], False) | np.insert(letter[:-1], 0, False))
        odd[:-1] |= letter[:-1] & (low[:-1] == low[1:])
        restored: list[str] = []
        used, users = np.zeros(0, np.int64), np.zeros(0, np.int64)  # restored words and the texts that they belong to
        if odd.any():
            from_, to, count = word_bounds(low, offsets)
            disguised = np.zeros(len(from_), bool)
            disguised[np.searchsorted(from_, np.flatnonzero(odd), "right") - 1] = True
            plain = ~disguised[np.searchsorted(from_, starts, "right") - 1]
            at = np.flatnonzero(disguised)
            _, one, used = np.unique(span_hashes(values, from_[at], to[at]), return_index=True, return_inverse=True)
            restored = [self.word(low[from_[i] : to[i]].tobytes().decode()) for i in at[one].tolist()]
            users = np.searchsorted(count, at, "right") - 1
        for text, a, b, parts in _apart(low, offsets):
            used, users = np.append(used, len(restored)), np.append(users, text)
            restored.append(self.spaced(parts))
            plain[np.searchsorted(starts, a) : np.searchsorted(starts, b)] = False
        hashes, owners = span_hashes(values, starts, ends)[plain], text_of[plain]
        if restored:
            raw = [x.encode() for x in restored]
            joined, edges = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
            starts, ends, first = word_bounds(joined, edges, IS_WORD)
            size = np.diff(first)[used]
            each = np.repeat(first[used] - np.cumsum(size) + size, size) + np.arange(size.sum())
            hashes = np.append(hashes, span_hashes(BYTE_VALUES[joined], starts, ends)[each])
            owners = np.append(owners, np.repeat(users, size))
        return hashes, owners


@dataclass
class ToxicityModel:
    """Weights of word hashes (sorted), the score of a text without any of them, and the character model."""

    hashes: np.ndarray
    weights: np.ndarray
    base: float
    characters: np.ndarray


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic); a document with several labels is toxic if one says so.

    Near copies count once: of texts that share their three smallest word hashes one is taken.  A word
    gets a weight if it stands in toxic texts too often for chance, with few false words expected
    among all that are tested.  Without labelled texts every score is one half.
    """
    characters = character_model(docs)
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(labelled_texts)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        restorer = Restorer(characters)
        for rows, data, offsets in text_slices(batches):
            hashes, owners = restorer.words(data, offsets)
            order = np.argsort(owners, kind="stable")
            edges = np.searchsorted(owners[order], np.arange(rows.num_rows + 1))
            sets = [np.unique(hashes[order[a:b]]).view(np.int64) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.view(np.uint64)[:3].tobytes() for x in sets], pa.binary()), rows.column("toxic"), pa.array(sets, pa.list_(pa.int64()))],
                names=["alike", "toxic", "words"])

    sets = texts.mapInArrow(run, "alike binary, toxic int, words array<long>").groupBy("alike").agg(
        F.max_by("words", F.struct("toxic", "words")).alias("words"), F.max("toxic").alias("toxic")).persist()
    toxic, total = sets.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, characters)
    share = toxic / total
    counts = sets.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n >= 3")
    rate = F.col("bad") / F.col("n")
    # The chance of so many toxic texts among n is at most exp(-n * divergence).
    bound = F.col("n") * (rate * F.log(rate / share) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0.0))
    tested = counts.count()
    strongest = counts.where(rate > share).select("word", "bad", "n", bound.alias("bound")).orderBy(
        F.desc("bound"), "word").limit(LARGEST_VOCABULARY).collect()
    sets.unpersist()
    last = max((i for i, x in enumerate(strongest, 1) if math.exp(-x.bound) * tested <= FALSE_WORDS * i), default=0)
    weight = lambda x: math.log((x.bad + 0.5) / (toxic + 1)) - math.log((x.n - x.bad + 0.5) / (total - toxic + 1))
    found = sorted((x.word % 2**64, weight(x)) for x in strongest[:last])
    return ToxicityModel(np.array([x for x, _ in found], np.uint64), np.array([x for _, x in found]), math.log(toxic / (total - toxic)), characters)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep=("doc_id",)) -> DataFrame:
    """`kept` and `toxicity` (0 to 1) of every document; each known word of a text counts once.

    Null and empty texts have no words and get the score of a text in which nothing was found.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    restorers: dict[int, Restorer] = {}

    def work(rows, data, offsets):
        own = shared.value
        restorer = restorers.setdefault(0, Restorer(own.characters))
        hashes, owners = restorer.words(data, offsets)
        total = np.full(rows.num_rows, own.base)
        if len(own.hashes):
            at = np.minimum(np.searchsorted(own.hashes, hashes), len(own.hashes) - 1)
            hit = own.hashes[at] == hashes
            pairs = np.unique(np.stack([owners[hit], at[hit]], axis=1), axis=0)
            np.add.at(total, pairs[:, 0], own.weights[pairs[:, 1]])
        return (1 / (1 + np.exp(-total)),)

    return map_texts(docs, "toxicity double", work, keep)
