"""Find edges between the non-centre members of an LSH bucket, which centre comparisons miss.

A bucket is open (unresolved) while its members span multiple components. Two exact pruning rules
eliminate nearly all comparisons, in time linear in the number of members:

- Members of the same component need not be compared. This handles large groups of edited copies.
- A member's overlap with another component is bounded by the number of its shingles that occur in
  any other component. This handles documents that only share a passage.

The remaining members are compared on full shingle sets, in blocks of bounded size. Only this step
can be superlinear; its cost grows with the number of members just below the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.llm.frames import join_salted, shuffle_partitions, store, with_key_totals
from wattsieve.llm.minhash import MinHashSettings

COLUMNS_PER_PRODUCT = 4096
MIN_BLOCK_SIZE = 32


def _build_neighbourhoods(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(host, id, component)`` for open buckets, keyed by their largest component (host).

    This merges a duplicate group's buckets from different bands into one neighbourhood.
    """
    labelled = members.select("bucket", "id").join(components, "id", "left")
    labelled = store(labelled.withColumn("component", coalesce("component", "id")))
    component_counts = labelled.groupBy("bucket", "component").count()
    buckets = component_counts.groupBy("bucket").agg(
        F.min(struct(-col("count"), "component"))["component"].alias("host"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_components"),
    )
    buckets = store(buckets.filter(col("n_components") > 1))
    with_host = join_salted(labelled, buckets, "bucket", "id", buckets)
    return with_host.select("host", "id", "component").distinct()


def _filter_by_shingle_overlap(
    neighbours: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep neighbours whose shingle overlap with other components could meet the threshold."""
    docs = neighbours.select("id", "component").distinct().join(shingle_sets, "id")
    size = F.size("shingles").cast("long").alias("size")
    shingles = docs.select(
        "id", "component", size, explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") != F.max("component")
    shared = with_key_totals(
        shingles, "shingle", "id", col("foreign"), foreign=spans_components
    )
    overlaps = shared.groupBy("id", "size").agg(count("*").alias("reach"))
    size, max_overlap = col("size"), col("reach")
    candidates = store(
        neighbours.join(
            overlaps.filter(settings.are_similar(max_overlap, size, max_overlap)), "id"
        )
    )
    with_min_size = with_key_totals(candidates, "host", "id", smallest=F.min("size"))
    filtered = with_min_size.filter(
        settings.are_similar(max_overlap, size, greatest(max_overlap, "smallest"))
    )
    return filtered.select("host", "id", "component", "size")


def _tiles(neighbours: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Hash-partition each neighbourhood into blocks and pair each guest block with every block.

    Guests are members outside the host component; their blocks are numbered first. Blocks shrink
    below the maximum size when that spreads the comparisons across all shuffle partitions.
    """
    is_guest = col("component") != col("host")
    sizes = alias_columns(
        n_rows=count("*"),
        n_guests=count_if(is_guest),
        guest_shingles=F.sum(when(is_guest, col("size"))),
        host_shingles=F.sum(when(~is_guest, col("size"))),
    )
    sizes = store(
        neighbours.groupBy("host").agg(*sizes).filter("n_guests > 0 and n_rows > 1")
    )
    n_comparisons = sizes.agg(
        F.sum(col("n_guests").cast("double") * col("n_rows"))
    ).first()[0]
    balanced_size = math.sqrt(
        (n_comparisons or 0) / shuffle_partitions(neighbours.sparkSession)
    )
    docs_per_block = min(settings.docs_per_block, max(balanced_size, MIN_BLOCK_SIZE))

    def count_blocks(n_docs: Column, n_shingles: Column) -> Column:
        return ceil(
            greatest(n_docs / docs_per_block, n_shingles / settings.shingles_per_block)
        )

    guest_blocks = count_blocks(col("n_guests"), col("guest_shingles"))
    host_blocks = count_blocks(col("n_rows") - col("n_guests"), col("host_shingles"))
    with_sizes = join_salted(neighbours, sizes, "host", "id", sizes)
    row_hash = xxhash64("id", "host")
    block = when(is_guest, pmod(row_hash, guest_blocks)).otherwise(
        guest_blocks + pmod(row_hash, host_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks) - 1
    )
    return with_sizes.select(
        "host", "id", "component", block.alias("block"), paired_blocks.alias("meets")
    )


def _count_shared_shingles(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``."""
    docs = np.repeat(
        np.arange(len(shingle_sets)), shingle_sets.value_lengths().to_numpy()
    )
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingles) > 1
    docs = docs[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, COLUMNS_PER_PRODUCT):
        mask = (columns >= start) & (columns < start + COLUMNS_PER_PRODUCT)
        incidence = np.zeros(
            (len(shingle_sets), min(COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[docs[mask], columns[mask] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _link_components_in_tile(tile: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Link each merged component in a tile to its union-find root; fewer edges than members."""
    shingle_sets = tile["shingles"].combine_chunks()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _count_shared_shingles(shingle_sets, left, right)
    is_similar = settings.are_similar(overlaps, sizes[left, None], sizes[right])
    encoded = tile["component"].combine_chunks().dictionary_encode()
    codes, (rows, columns) = encoded.indices.to_numpy(), np.nonzero(is_similar)
    edges = codes[[left[rows], right[columns]]]
    roots = np.arange(len(encoded.dictionary))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    component_ids = encoded.dictionary
    return pa.table(
        {
            "component": component_ids.take(non_roots),
            "other": component_ids.take(roots[non_roots]),
        }
    )


def find_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return edges connecting all components that have similar members in the same bucket.

    ``members`` has ``(bucket, id)``, ``components`` has ``(id, component)`` and ``shingle_sets``
    has ``(id, shingles)``. A document missing from ``components`` is a singleton component.
    """
    neighbours = store(_build_neighbourhoods(members, components))
    candidates = store(_filter_by_shingle_overlap(neighbours, shingle_sets, settings))
    replicated = (
        _tiles(candidates, settings)
        .join(shingle_sets, "id")
        .withColumn("meets", explode("meets"))
    )
    tile_keys = {"low": least("block", "meets"), "high": greatest("block", "meets")}
    tiles = replicated.withColumns(tile_keys).groupBy("host", *tile_keys)
    edge_schema = components.select("component", col("component").alias("other")).schema
    return tiles.applyInArrow(
        lambda tile: _link_components_in_tile(tile, settings), edge_schema
    )
