"""Placing rows on shards through a lookup table that every shard fills by its own preference order.

The shards take turns; each claims the first free slot of its permutation of the slots.  All get
almost equal shares, and when a shard joins or leaves, few slots change hands besides its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, functions as F

TABLE_SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it; `slots` is a prime, so every step visits all slots."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots or not _is_prime(slots):
        raise ValueError("needs distinct shards and a prime number of slots that is no smaller than theirs")
    order = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        order.append((int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1))
    owners, tried, filled = [-1] * slots, [0] * len(shards), 0
    while True:
        for shard, (offset, step) in enumerate(order):
            while owners[slot := (offset + tried[shard] * step) % slots] >= 0:
                tried[shard] += 1
            owners[slot], filled = shard, filled + 1
            if filled == slots:
                return owners


def assign_shards(rows: DataFrame, key: Sequence[Column], shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The rows with `placement`, a struct of slot, shard index and shard name.

    The table has `slots` entries whatever the data holds, so it travels with the plan as a constant.
    Equal keys share a shard.  Null parts of a key are skipped by the hash; give a second part (such as
    the text) where many rows lack the first, or they all meet on one shard.  An existing column named
    `placement` is replaced.
    """
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",").cast("array<int>")
    names = F.split(F.lit("\n".join(shards)), "\n")
    slot = F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")
    placed = rows.withColumn("placement", F.struct(slot.alias("slot"), F.get(owners, slot).alias("shard")))
    return placed.withColumn("placement", F.col("placement").withField("name", F.get(names, F.col("placement.shard"))))
