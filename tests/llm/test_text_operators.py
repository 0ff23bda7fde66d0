"""Operators on texts against plain restatements of their rules."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lendflow.llm.components import connected_components
from lendflow.llm.decontamination import find_benchmark_text, is_contaminated
from lendflow.llm.packing import END_OF_DOCUMENT, Encoder, pack
from lendflow.llm.sharding import assign_shards, slot_owners
from lendflow.llm.simhash import near_duplicates, one_of_each_group
from lendflow.llm.substring_dedup import remove_repeated_windows
from lendflow.llm.token_counts import count_tokens, read_vocabulary
from tests.llm.rows import documents, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SPACES = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1, "clash") for i, text in documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, window string, fingerprint int, kept string").repartition(3)


def empty(docs):
    return docs.where("false")


def test_slots_are_shared_evenly_and_stay_when_a_shard_leaves():
    shards = [f"s{i}" for i in range(10)]
    before, after = slot_owners(shards, 10_007), slot_owners(shards[:-1], 10_007)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 10_007
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            slot_owners(bad)
    with pytest.raises(ValueError):
        slot_owners(["a"], 10_000)


def test_equal_keys_share_a_shard(docs):
    placed = assign_shards(docs, [docs["doc_id"], docs["text"]], ["a", "b", "c"], 101)
    rows = placed.collect()
    assert len(rows) == len(documents()) and assign_shards(empty(docs), [docs["doc_id"]], ["a"], 101).count() == 0
    owners, seen = slot_owners(["a", "b", "c"], 101), {}
    for row in rows:
        assert row.placement.shard == owners[row.placement.slot] and row.placement.name == "abc"[row.placement.shard]
        assert seen.setdefault((row.doc_id, row.text), row.placement) == row.placement


def check_removed_words(docs, rows):
    first = {}
    for doc_id, text in rows:
        words = SPACES.findall(text or "")
        for i in range(len(words) - 49) if doc_id is not None else ():
            window = tuple(words[i : i + 50])
            first[window] = min(doc_id, first.get(window, doc_id))
    expected = []
    for doc_id, text in rows:
        words = SPACES.findall(text or "")
        gone = {j for i in range(len(words) - 49) if doc_id is not None and first[tuple(words[i : i + 50])] < doc_id for j in range(i, i + 50)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [tuple(x) for x in remove_repeated_windows(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    return expected


def test_removed_words_are_those_in_windows_of_earlier_documents(docs):
    expected = check_removed_words(docs, documents())
    assert sum(x[2] > 0 for x in expected) >= 7
    assert remove_repeated_windows(empty(docs)).count() == 0


def test_every_repetition_of_a_partly_quoted_block_loses_the_quoted_words(spark):
    block = prose(60, 200)
    quote = " ".join(block.split()[60:125])
    rows = [(1, f"{prose(61, 30)} {quote} {prose(62, 30)}"), (2, f"{block} {prose(63, 20)} {block}"), (2, f"{prose(64, 10)} {block}")]
    expected = check_removed_words(spark.createDataFrame(rows, "doc_id long, text string"), rows)
    assert [x[2] for x in expected] == [0, 130, 65]


def test_token_counts_are_those_of_greedy_longest_match(docs):
    pieces = set(read_vocabulary(TOKENIZER))

    def greedy(word):
        count, rest = 0, b" " + word.encode()
        while rest:
            rest, count = rest[max(n for n in range(1, min(len(rest), 130) + 1) if rest[:n] in pieces) :], count + 1
        return count

    known = {}
    expected = [(i, len(w), sum(known.setdefault(x, None) or known.update({x: greedy(x)}) or known[x] for x in w))
                for i, w in ((i, SPACES.findall(t or "")) for i, t in documents())]
    found = [(x.kept.doc_id, x.n_words, x.n_tokens) for x in count_tokens(docs, TOKENIZER).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert count_tokens(empty(docs), TOKENIZER).count() == 0


def test_ids_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encode = Encoder(TOKENIZER)
    odd = ["", " ", "a  b", "a \n b", "\n\n x", "it's  'll  I 'm", "<|endoftext|> x<|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>  ", "naïve 東京   x y", "tab\t tab", "end ", "x" * 300, "1234 5.6", "\r\n a\x0b b\x85 c", "🎉 🎉"]
    for text in [t or "" for _, t in documents()] + odd:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


def test_packing_places_every_token_once_without_padding(docs):
    encode = Encoder(TOKENIZER)
    wanted = sorted([*encode(text or "").tolist(), END_OF_DOCUMENT] for _, text in documents())
    rows = pack(docs, TOKENIZER, 256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for x in rows:
        assert len(x.ids) == x.length and x.ids_crc32 == zlib.crc32(np.array(x.ids, "<u4").tobytes())
        sequences[x.sequence_id].append((x.offset, x.length))
        texts[x.doc_id].append((x.start, x.ids, x.doc_tokens))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert sorted(i for x in rows for i in x.ids) == sorted(i for x in wanted for i in x)
    whole = {i: sum((ids for _, ids, _ in sorted(x)), []) for i, x in texts.items() if i not in (27, None)}
    assert all(whole[i] in wanted and texts[i][0][2] == len(whole[i]) for i in whole)
    assert pack(empty(docs), TOKENIZER).count() == 0


def brute_fingerprint(text):
    words = SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_join_fingerprints_within_four_bits(spark, docs):
    rows = documents()
    long = prose(40, 900).split()
    for k in range(12):  # a chain of small edits
        long[70 * k] = f"edit{k}"
        rows.append((100 - k, " ".join(long)))
    more = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string")
    prints = [brute_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    links = 0
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            links += prints[a] != prints[b]
            group = [group[a] if x == group[b] else x for x in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = [(rows[i][0], prints[i], least[group[i]]) for i in range(len(rows))]
    found = [(x.kept.doc_id, x.fingerprint % 2**64, x.component_id) for x in near_duplicates(more).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and links > 3
    assert near_duplicates(empty(docs)).count() == 0
    stay = one_of_each_group(more).collect()
    assert len(stay) == len(set(group))
    assert sorted(x.doc_id for x in stay if x.doc_id is not None) == sorted(x for x in least.values() if x is not None)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)] + [(3, 1050), (1, 1)]
    found = {x.node: x.component for x in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(100, 161)) and all(found[i] == 3 for i in (3, 7, *range(1000, 1100))) and found[1] == 1


def brute_hits(text, items):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for item, body in items:
        own = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        size = min(13, len(own))
        for w in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == w:
                    hit.update(range(i, i + size))
                    ids.add(item)
    return len(words), len(hit), sorted(str(x) for x in ids if x is not None)


@pytest.mark.parametrize("block", [4 << 20, 500])
def test_benchmark_windows_are_found_in_changed_case_and_punctuation(spark, block):
    question = prose(50, 30)
    items = [(1, question), (10, question), (2, "Short, one"), (3, None), (4, "..."), (None, prose(51, 20)), (5, prose(52, 14)), (1, question)]
    loud = question.upper().replace(" ", ", ", 9)
    docs = [(1, f"{prose(53, 20)} {loud}. {prose(54, 10)}"), (2, "a short one; SHORT (one)"), (3, None), (4, ""), (5, prose(51, 20)),
            (6, prose(52, 13) + " " + prose(52, 14)), (7, prose(55, 3000) + " short one"), (7, "shortone short onex"), (8, "ÜBER short\tone")]
    found = find_benchmark_text(
        spark.createDataFrame([(*x, "clash") for x in docs], "doc_id long, text string, hits string"),
        spark.createDataFrame(items, "item_id long, text string"), automaton_bytes=block).withColumn("bad", is_contaminated()).collect()
    expected = [(i, *brute_hits(t, items)) for i, t in docs]
    assert sorted([(x.kept.doc_id, x.n_words, x.n_hit, list(x["items"])) for x in found], key=str) == sorted(expected, key=str)
    assert {x.kept.doc_id for x in found if x.bad} >= {1, 2, 5, 6}
    text = dict(docs)[1].encode()
    hit = next(x for x in found if x.kept.doc_id == 1)
    assert text[hit.hits[0] : hit.hits[1]].decode() == loud
    none = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string"))
    assert {x.n_hit for x in none.collect()} == {0}
