"""DataFrames of compressed numeric blocks, for count tables with billions of small entries.

One Spark row per bigram would be several times larger than the source text. A block holds all of a
task's entries for one shard, so Spark shuffles and stores only a few bytes per entry.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BLOCK_SCHEMA = (
    "shard bigint, kind string, origin bigint, arrays binary, totals array<bigint>"
)
_ARROW_TYPES = (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
_HEADER = np.dtype([("type", "S3"), ("length", "<u4")])


class Block(NamedTuple):
    """Arrays that belong to a shard. ``totals`` stay uncompressed so Spark can aggregate them."""

    shard: int
    kind: str
    origin: int
    arrays: Sequence[np.ndarray]
    totals: Sequence[int] = ()


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress 1-D arrays after byte shuffling, which groups bytes of equal significance.

    Hash keys (uint64) are usually sorted, so they are delta-encoded.
    """
    buffer = io.BytesIO()
    for values in map(np.ascontiguousarray, arrays):
        if values.dtype == np.uint64:
            values = np.diff(values, prepend=np.uint64(0))
        buffer.write(np.array((values.dtype.str, len(values)), _HEADER).tobytes())
        buffer.write(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())
    return zstandard.compress(buffer.getbuffer(), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress and decode the arrays serialised by ``pack``."""
    buffer = io.BytesIO(zstandard.decompress(packed))
    arrays = []
    while header := buffer.read(_HEADER.itemsize):
        dtype_name, length = np.frombuffer(header, _HEADER)[0].item()
        dtype = np.dtype(dtype_name.decode())
        byte_planes = np.frombuffer(buffer.read(length * dtype.itemsize), np.uint8)
        values = (
            np.stack(byte_planes.reshape(dtype.itemsize, length), axis=1)
            .ravel()
            .view(dtype)
        )
        arrays.append(np.cumsum(values) if dtype == np.uint64 else values)
    return arrays


def to_batch(blocks: Iterable[Block]) -> pa.RecordBatch:
    """Serialise blocks into a record batch matching ``BLOCK_SCHEMA``."""
    rows = [block._replace(arrays=pack(block.arrays)) for block in blocks]
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(_ARROW_TYPES)
    ]
    return pa.record_batch(columns, names=Block._fields)


def group_by_kind(table: pa.Table) -> dict[str, list[Block]]:
    """Deserialise rows into blocks, grouped by kind and sorted by origin."""
    blocks_by_kind = defaultdict(list)
    for row in sorted(table.to_pylist(), key=lambda row: row["origin"]):
        blocks_by_kind[row["kind"]].append(
            Block(**{**row, "arrays": unpack(row["arrays"])})
        )
    return blocks_by_kind


def concat_blocks(blocks: Sequence[Block]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of blocks of the same kind."""
    return [np.concatenate(parts) for parts in zip(*(block.arrays for block in blocks))]


def group_indices_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard and the indices where it occurs, both in ascending order."""
    if len(shards):
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            yield int(shards[indices[0]]), indices


def filter_by_kind(blocks_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the blocks whose kind is in ``kinds``."""
    return blocks_df.filter(col("kind").isin(*kinds))


def apply_per_shard(
    block_dfs: Sequence[DataFrame],
    combine: Callable[[int, dict[str, list[Block]]], Iterable[Block]],
) -> DataFrame:
    """Union the DataFrames, group by shard and apply ``combine`` to produce new blocks."""

    def combine_group(key, table):
        return pa.Table.from_batches(
            [to_batch(combine(key[0].as_py(), group_by_kind(table)))]
        )

    return (
        reduce(DataFrame.union, block_dfs)
        .groupBy("shard")
        .applyInArrow(combine_group, BLOCK_SCHEMA)
    )
