"""The tree of turns that conversations share from their start on, as needed to encode common beginnings once.

Conversations lie sorted by their turns, so those that begin alike are neighbours, and the number of turns
that neighbours share says where they part.  A node of the tree is an interval of neighbours that all
share its depth.  A table of minima over all power-of-two ranges lets every node find both ends of its interval
by bisection, independent of all others; what a node reports are then differences of running sums.
Each task does this for a range of the sorted conversations; only nodes that reach over the edge of a
range, at most one per turn of the edge's conversations, are added up afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lendflow.llm.text import cut_lineage, span_hashes

NO_ID = np.iinfo(np.int64).min
NODE = "node struct<a:bigint, b:bigint>"
_KEY = pa.struct([("a", pa.int64()), ("b", pa.int64())])


def gathered(rows: DataFrame) -> DataFrame:
    """`conv_id` and `turns` (role, text) of each conversation, ordered by turn (null first), then role and text.

    Null roles and texts are empty.  Rows without conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select("conv_id", in_order("turns").alias("turns"))


def in_order(turns: str) -> Column:
    """The roles and texts of sorted turns."""
    return F.transform(turns, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))


def minima(values: np.ndarray) -> list[np.ndarray]:
    """For each k the minima of all ranges of 2**k neighbours."""
    table = [values]
    while 2 * (width := 1 << (len(table) - 1)) <= len(values):
        table.append(np.minimum(table[-1][:-width], table[-1][width:]))
    return table


def reach(table: list[np.ndarray], start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
    """How far each `start` can go right (`step` 1) or left (-1) over values of at least `least`.

    Going right it takes the values from `start` on, going left those before `start`.
    """
    at = start.copy()
    for k in range(len(table) - 1, -1, -1):
        low = at if step > 0 else at - (1 << k)
        inside = (low >= 0) & (low < len(table[k]))
        free = inside & (table[k][np.where(inside, low, 0)] >= least) if len(table[k]) else inside
        at = np.where(free, at + step * (1 << k), at)
    return at


def lowest(table: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The minimum between each start and end (exclusive, later than the start)."""
    level = np.frexp((end - start).astype(float))[1] - 1
    out = np.empty(len(start), table[0].dtype)
    for k in np.unique(level):
        mine = level == k
        out[mine] = np.minimum(table[k][start[mine]], table[k][end[mine] - (1 << int(k))])
    return out


def prefix_keys(paths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 128-bit key of every prefix, the empty one included; `paths` has two hashes per turn, `first` a row's first turn."""
    lengths = np.diff(first) + 1
    begin = np.repeat(first[:-1], lengths)
    end = begin + np.arange(len(begin)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.stack([span_hashes(paths[:, i], begin, end) for i in (0, 1)], 1).view(np.int64)


def shared_turns(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each row shares with the row before it; -1 for the first row."""
    offset = np.cumsum(lengths + 1) - lengths - 1
    both = np.minimum(lengths[1:], lengths[:-1]) + 1
    row = np.repeat(np.arange(len(both)), both)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    same = (keys[offset[row] + depth] == keys[offset[row + 1] + depth]).all(1)
    return np.concatenate([[-1], np.bincount(row, same, len(both)).astype(np.int64) - 1])


def nodes_of_range(ids: np.ndarray, first: np.ndarray, paths: np.ndarray, sizes: np.ndarray, before: int, after: int) -> dict[str, np.ndarray]:
    """All nodes that a range of sorted conversations has members of, as columns.

    `before` and `after` are the turns shared with the neighbouring ranges' conversations, -1 without one.
    """
    lengths, keys = np.diff(first), prefix_keys(paths, first)
    shared = shared_turns(keys, lengths)
    nearest, smallest = minima(shared[1:]), minima(ids)
    # A row begins one node for each turn that it doesn't share with the row before; the first row begins all.
    begun = lengths - shared
    number = np.concatenate([[0], np.cumsum(begun)])
    row = np.repeat(np.arange(len(ids)), begun)
    depth = np.arange(len(row)) - number[row] + shared[row] + 1
    # Value i of `nearest` lies between rows i and i + 1.
    end = reach(nearest, row, depth, 1) + 1
    above = np.where(depth - 1 > shared[row], row, reach(nearest, row, depth - 1, -1))
    parent = np.where(depth > 0, number[above] + depth - 1 - shared[above] - 1, 0)

    true_shared = np.concatenate([[before], shared[1:]])
    text = np.concatenate([[0], np.cumsum(sizes)])
    before_depth = text[first[row] + np.maximum(depth - 1, 0)] - text[first[row]]
    common = text[first[:-1] + np.maximum(true_shared, 0)] - text[first[:-1]]
    saved = np.concatenate([[0], np.cumsum(common)])
    # A node's first row shares less than the node's depth, unless the node began in an earlier range.
    earlier = (row == 0) & (depth <= before)
    since = np.where(earlier, row, row + 1)
    is_last = np.append(shared[1:], after) < lengths
    leaves = np.concatenate([[0], np.cumsum(is_last)])
    key = np.cumsum(lengths + 1) - lengths - 1
    child = (depth > 0) & ~earlier
    return {
        "node": keys[key[row] + depth], "above": keys[key[row] + np.maximum(depth - 1, 0)], "depth": depth,
        "conv_id": lowest(smallest, row, end), "parent_conv_id": lowest(smallest, row, end)[parent], "n_convs": end - row,
        "n_children": np.bincount(parent[child], minlength=len(row)), "n_leaves": leaves[end] - leaves[row],
        "saved": saved[end] - saved[since] - (end - since) * before_depth,
        "is_open": earlier | (end == len(ids)) & (depth <= after),
    }


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and for each conversation the `node` at which it ends.

    `conversations` has `conv_id` and `turns` (role, text), see `gathered`; other columns are not looked at.  A node stands
    for a beginning of `depth` turns, the root for the empty one.  Nodes have the smallest `conv_id` that begins so
    and that of their parent (null for the root), the number of such conversations, of children and of
    childless nodes below (`n_convs`, `n_children`, `n_leaves`), and `saved`, the bytes of text that need no second
    encoding in the node and below it.  Equal conversations are members of the same nodes; a null conv_id counts as
    the smallest.  A table without rows has no nodes.  A conversation is one row, however long.
    """
    hashes = lambda x: F.array(F.xxhash64(x["role"], x["text"]), F.xxhash64(x["text"], F.lit("2"), x["role"]))
    given = conversations.select(F.coalesce("conv_id", F.lit(NO_ID)).cast("long").alias("conv_id"), F.flatten(F.transform("turns", hashes)).alias("path"),
                                 F.transform("turns", lambda x: F.octet_length(x["text"])).alias("sizes"))
    # Equal paths are ordered by id, so that many copies of one conversation spread over ranges too.
    ranges = cut_lineage(given.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("part", F.spark_partition_id()))
    edges = sorted(ranges.groupBy("part").agg(F.min("path"), F.max("path")).collect())
    common = lambda a, b: next((i // 2 for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)) // 2)
    between = [-1, *[common(a[2], b[1]) for a, b in zip(edges, edges[1:])], -1]
    shared_at = {x[0]: (between[i], between[i + 1]) for i, x in enumerate(edges)}

    def read(batches) -> tuple | None:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return None
        path, sizes = (table.column(x).combine_chunks() for x in ("path", "sizes"))
        first = np.concatenate([[0], np.cumsum(sizes.value_lengths().to_numpy())]).astype(np.int64)
        return (table.column("conv_id").to_numpy(), first, path.flatten().to_numpy().view(np.uint64).reshape(-1, 2),
                sizes.flatten().to_numpy().astype(np.int64), *shared_at[table.column("part")[0].as_py()])

    def column(values: np.ndarray) -> pa.Array:
        return pa.array(values) if values.ndim == 1 else pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in values.T], fields=list(_KEY))

    def find(batches):
        batches = list(batches)
        found = read(batches) if batches else None
        if found:
            columns = nodes_of_range(*found)
            yield pa.RecordBatch.from_arrays([column(x) for x in columns.values()], list(columns))

    counts = ("n_convs", "n_children", "n_leaves", "saved")
    nodes = cut_lineage(ranges.mapInArrow(find, f"{NODE}, above struct<a:bigint, b:bigint>, depth long, conv_id long, parent_conv_id long, "
                                          + ", ".join(f"{x} long" for x in counts) + ", is_open boolean"))
    merged = nodes.where("is_open").groupBy("node", "above", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(x).alias(x) for x in counts])
    over_edges = cut_lineage(merged)
    # A parent that reaches over an edge may have its smallest member elsewhere.  There are few such parents.
    parents = over_edges.select(F.col("node").alias("above"), F.col("conv_id").alias("smallest"), (F.col("depth") + 1).alias("depth"))
    whole = nodes.where("NOT is_open").drop("is_open").unionByName(over_edges).join(parents, ["above", "depth"], "left")
    named = lambda x: F.nullif(x, F.lit(NO_ID))
    tree = whole.select("node", named(F.col("conv_id")).alias("conv_id"), "depth",
                        F.when(F.col("depth") > 0, named(F.coalesce("smallest", "parent_conv_id"))).alias("parent_conv_id"), *counts)

    def last(batches):
        for batch in batches:
            if batch.num_rows:
                ids, first, paths, *_ = read([batch])
                ends = np.stack([span_hashes(paths[:, i], first[:-1], first[1:]) for i in (0, 1)], 1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), column(ends)], ["conv_id", "node"])

    return tree, ranges.mapInArrow(last, f"conv_id long, {NODE}").select(named(F.col("conv_id")).alias("conv_id"), "node")
