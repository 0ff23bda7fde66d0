"""Word-piece counts by one linear pass of a longest-match automaton, without building the pieces.

The vocabulary forms a trie.  Where a word leaves the trie, a failure link leads to the state that
greedy longest-match would be in after taking the pieces recognised so far, and the number of those
pieces is stored with the link.  The links are resolved into one table of (state, byte), so a word
costs one lookup a byte, and numpy moves all words of a slice forward together.
"""

from __future__ import annotations

import functools
import json

import numpy as np
from pyspark.sql import DataFrame

from lendflow.llm.text import map_texts, word_bounds

_POPS = 20  # an entry holds the next state in this many low bits and the popped pieces above them


@functools.cache
def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file (JSON) as bytes, in the order of their ids; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content.get("added_tokens", ())}
    of = byte_of_char()
    pieces = sorted(content["model"]["vocab"].items(), key=lambda x: x[1])
    return [bytes(of[c] for c in piece) for piece, _ in pieces if piece not in special]


class LongestMatch:
    """The automaton over a vocabulary that holds every single byte, so that no word is unknown."""

    def __init__(self, pieces: list[bytes]) -> None:
        children: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    ends[len(children)] = False
                    children.append({})
                state = children[state][byte]
            ends[state] = True
        if len(children[0]) < 256 or not all(ends[x] for x in children[0].values()):
            raise ValueError("the vocabulary must hold every single byte")
        count = len(children)
        self.table = np.zeros((count, 256), np.int32)
        self.left = np.zeros(count, np.int32)  # pieces still to come if the word ends in this state
        for byte, child in children[0].items():
            self.table[0, byte] = child
        failed: dict[int, np.ndarray] = {}  # rows without the state's own children
        level = [(0, byte, child) for byte, child in children[0].items()]
        while level:
            below = []
            for parent, byte, state in level:
                if ends[state]:
                    link, popped = 0, 1
                else:
                    entry = int(failed[parent][byte])
                    link, popped = entry & ((1 << _POPS) - 1), entry >> _POPS
                self.left[state] = popped + self.left[link]
                self.table[state] = self.table[link] + (popped << _POPS)
                if children[state]:
                    failed[state] = self.table[state].copy()
                    for b, child in children[state].items():
                        self.table[state, b] = child
                        below.append((state, b, child))
            level = below

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end], taken with one space before it."""
        order = np.argsort(starts - ends, kind="stable")
        at, length = starts[order], (ends - starts)[order]
        state = np.full(len(at), self.table[0, 0x20], np.int64)
        pieces = np.zeros(len(at), np.int64)
        flat, active = self.table.reshape(-1), len(at)
        for step in range(int(length[0]) if len(at) else 0):
            active = int(np.searchsorted(-length[:active], -step, "left"))
            entry = flat[state[:active] * 256 + data[at[:active] + step]]
            state[:active] = entry & ((1 << _POPS) - 1)
            pieces[:active] += entry >> _POPS
        out = np.empty(len(at), np.int64)
        out[order] = pieces + self.left[state]
        return out


@functools.lru_cache(1)
def _automaton(path: str) -> LongestMatch:
    return LongestMatch(read_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`kept.doc_id`, `n_words` and `n_tokens` of every document.

    Words are separated by white space; each is matched greedily with a space before it.  A null or
    empty text has no words.  `vocabulary` is the path of a byte-level tokenizer file that all
    machines can read; each Python worker builds the automaton once.
    """
    def work(rows, data, offsets):
        starts, ends, first = word_bounds(data, offsets)
        total = np.concatenate([[0], np.cumsum(_automaton(vocabulary).count(data, starts, ends))])
        return np.diff(first), total[first[1:]] - total[first[:-1]]

    return map_texts(docs, "n_words long, n_tokens long", work)
