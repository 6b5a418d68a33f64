"""A blocked Bloom filter (Putze et al., 2007), built with Spark and probed on executors.

Each key sets one bit in each of the eight 64-bit words of one block, so a probe touches a single
cache line.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, transform, xxhash64

from wattsieve.llm.text import sizes_to_offsets, list_array

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK


def _block_index(key: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_positions(key: Column) -> Column:
    """Return a second hash whose six-bit slices select the bit position within each word."""
    return xxhash64(lit("bits"), key)


@dataclass(frozen=True)
class BloomFilter:
    """A set membership test that allows false positives but no false negatives."""

    words: Broadcast
    blocks: int

    def may_hold(self, keys: Column) -> Column:
        """Test each key in an array for membership. The array and its keys must be non-null."""
        words = self.words

        def probe(block_indices: pa.Array, bit_hashes: pa.Array) -> pa.Array:
            shifts = np.arange(WORDS_PER_BLOCK) * 6
            positions = (bit_hashes.flatten().to_numpy()[:, None] >> shifts) & 63
            bits = (words.value[block_indices.flatten().to_numpy()] >> positions) & 1
            return list_array(
                bits.all(axis=1),
                sizes_to_offsets(block_indices.value_lengths().to_numpy()),
            )

        block_indices = transform(keys, lambda key: _block_index(key, self.blocks))
        return arrow_udf(probe, "array<boolean>")(
            block_indices, transform(keys, _bit_positions)
        )


def build_bloom_filter(
    keys_df: DataFrame, num_keys: int, bits_per_key: int = 16, max_bytes: int = 64 << 20
) -> BloomFilter:
    """Build a Bloom filter from the single column of ``keys_df``.

    Sixteen bits per key give a false positive rate of about 0.1%. The filter size is capped at
    ``max_bytes``; beyond that, more keys raise the rate but never cause false negatives.
    """
    required_blocks = math.ceil(num_keys * bits_per_key / (8 * BLOCK_BYTES))
    num_blocks = max(1, min(required_blocks, max_bytes // BLOCK_BYTES))
    key = keys_df[0]
    hashed_df = keys_df.select(
        _block_index(key, num_blocks).alias("block"),
        _bit_positions(key).alias("numbers"),
    )
    position_exprs = [
        f"int(shiftright(numbers, {6 * i}) & 63)" for i in range(WORDS_PER_BLOCK)
    ]
    mask_exprs = [f"bit_or(shiftleft(1L, {position}))" for position in position_exprs]
    block_masks = hashed_df.groupBy("block").agg(*map(expr, mask_exprs)).toArrow()
    words = np.zeros((num_blocks, WORDS_PER_BLOCK), np.int64)
    for i, column in enumerate(block_masks.columns[1:]):
        words[block_masks["block"].to_numpy(), i] = column.to_numpy()
    return BloomFilter(keys_df.sparkSession.sparkContext.broadcast(words), num_blocks)
