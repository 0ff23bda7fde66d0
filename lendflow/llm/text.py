"""Texts of Arrow batches as numpy arrays: bounded slices, word boundaries and hashes.

Python tasks use these to treat all texts of a slice at once instead of word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from lendflow.session import work_root

SLICE_BYTES = 1 << 21

#: Bytes of words that white space (space, tab, line ends, form feed) separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A fixed 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_column(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("text") if "text" in batch.schema.names else pc.struct_field(batch.column("kept"), "text")


def text_slices(batches, limit: int = SLICE_BYTES) -> Iterator[tuple]:
    """(rows, bytes, offsets) for runs of rows with about `limit` bytes of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8(text_column(batch))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple:
    """Starts and ends of all words, and for each text the number of words before it (one more entry at the end)."""
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    for flags, edge in ((first, offsets[:-1][filled]), (last, offsets[1:][filled] - 1)):
        flags[edge] = inside[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values, equal for equal spans wherever they stand."""
    global _powers
    if len(_powers[0]) <= len(values):
        size = 1 << (len(values) + 1).bit_length()
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, _MASK + 1)))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def map_texts(docs: DataFrame, results: str, work: Callable, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Run `work(rows, bytes, offsets)`, which returns an array for each column of `results`, over all texts.

    The columns named in `keep` come back as the fields of the struct `kept`, so that no name of
    theirs can clash with a result.
    """
    given = docs.select(F.struct(*[docs[c] for c in keep]).alias("kept"), *([] if "text" in keep else [docs["text"]]))
    schema = StructType([StructField("kept", given.schema["kept"].dataType), *StructType.fromDDL(results)])

    def run(batches):
        for rows, data, offsets in text_slices(batches):
            columns = [pa.array(x) if isinstance(x, np.ndarray) else x for x in work(rows, data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column("kept"), *columns], names=schema.names)

    return given.mapInArrow(run, schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows stored in the cluster's shared checkpoint folder, so that a lost executor costs no earlier step."""
    work_root(df.sparkSession)
    return df.checkpoint()
