"""Detect co-occurring alerts: region-wide days and groups of meters repeatedly flagged together.

Finding meters that share several flagged days is a set overlap join. It is computed exactly,
without a self-join of meters on region or day:

1. Meters with identical flagged days are deduplicated into one weighted node.
2. Days that flag much of a large region are *hot*. Nodes with the same hot days form one weighted
   equivalence class, and links determined by hot days alone are computed between classes.
   Eight outages thus produce at most 256 classes, however many meters they affect.
3. Days are sorted by ascending frequency. A linked pair is counted in exactly one *block*, the nodes
   containing the pair's first shared day, so individual nodes are compared only if they share a
   non-hot day. A large block is split by the second shared day, then the third, while that reduces cost.
4. Blocks are split into tiles of bounded size. A task processes a tile with one matrix product and
   returns one row per node (its link count and one edge), never the full edge list.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    median,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from wattsieve.functions.components import connected_components
from wattsieve.functions.frames import alias_columns
from wattsieve.functions.skew import (
    join_in_blocks,
    compute_salt,
    repartition_for_compute,
    with_group_totals,
)
from wattsieve.sources.scratch import materialize

REGION_DAY_KEY = ["region_id", "reading_date"]
# A day that exceeds one tile is hot if its flagged meter count is in the region's top FULLEST_DAYS,
# or is at least TIMES_THE_MEDIAN times the region's median. These values affect only performance.
FULLEST_DAYS, TIMES_THE_MEDIAN = 10, 8
# Hot day IDs start at this offset, so they sort after all other days.
HOT_DAY_OFFSET = 1 << 62


def region_wide_days(
    scored: DataFrame, *, min_meters: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Return the days on which much of a region is flagged, suggesting an outage or a data fault."""
    reporting_count = F.count("*")
    flagged_count = count_if("predicted_anomaly")
    return (
        scored.dropna(subset="region_id")
        .groupBy(*REGION_DAY_KEY)
        .agg(
            *alias_columns(
                reporting_meters=reporting_count, flagged_meters=flagged_count
            )
        )
        .withColumn("flagged_share", col("flagged_meters") / col("reporting_meters"))
        .filter(
            (col("flagged_meters") >= min_meters) & (col("flagged_share") >= min_share)
        )
    )


def _flagged_days(scored: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Collect shared flagged day IDs, rarest first, for each meter with at least ``min_shared``."""
    flags = scored.filter("predicted_anomaly").dropna(subset="region_id")
    flags = materialize(flags.select("meter_id", *REGION_DAY_KEY))
    count = col("count")
    region_window = Window.partitionBy("region_id")
    is_top_day = (
        row_number().over(region_window.orderBy(count.desc(), "reading_date"))
        <= FULLEST_DAYS
    )
    is_skewed = count >= TIMES_THE_MEDIAN * median(count).over(region_window)
    offset = when(
        (count > tile_size) & (is_top_day | is_skewed), HOT_DAY_OFFSET
    ).otherwise(0)
    shared_days = (
        flags.groupBy(*REGION_DAY_KEY)
        .count()
        .filter(count > 1)
        .withColumn("offset", offset)
    )
    day_id = (col("offset") + monotonically_increasing_id()).alias("day")
    day_ids = materialize(
        shared_days.orderBy(count, *REGION_DAY_KEY).select(*REGION_DAY_KEY, day_id)
    )
    indexed_flags = join_in_blocks(
        flags, day_ids, REGION_DAY_KEY, compute_salt("meter_id")
    )
    meters = indexed_flags.groupBy("meter_id").agg(
        sort_array(collect_list("day")).alias("days")
    )
    return meters.filter(size("days") >= min_shared)


def _equivalence_classes(nodes: DataFrame, min_shared: int) -> DataFrame:
    """Return nodes with at least ``min_shared`` hot days, with those ``days``, their class and its weight."""
    hot_days = nodes.withColumn(
        "days", F.filter("days", lambda day: day >= HOT_DAY_OFFSET)
    )
    class_aggs = {"class": F.min("node"), "class_weight": F.sum("weight")}
    candidates = hot_days.filter(size("days") >= min_shared)
    return with_group_totals(candidates, ["days"], "node", **class_aggs)


def _extend_blocks(members: DataFrame, min_shared: int) -> DataFrame:
    """Extend each node's block key with every candidate next shared day, dropping singleton blocks."""
    prefix_length = size("days") - (min_shared - size("block")) + 1
    candidate_days = F.slice("days", col("used") + 1, prefix_length - col("used"))
    exploded = members.select(
        "node", "weight", "days", "block", "used", posexplode(candidate_days)
    )
    extended = exploded.withColumns(
        {
            "block": array_append("block", col("col")),
            "used": col("used") + col("pos") + 1,
        }
    )
    # Blocks that start with a hot day are reserved for classes, which contain only hot days.
    is_eligible = (col("block")[0] < HOT_DAY_OFFSET) | (
        col("days")[0] >= HOT_DAY_OFFSET
    )
    eligible = extended.filter(is_eligible).drop("pos", "col")
    with_sizes = with_group_totals(eligible, ["block"], "node", size=F.count("*"))
    return materialize(with_sizes.filter("size > 1"))


def _assign_blocks(nodes: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Return one row per node and block, such that each linked pair is counted in exactly one block."""
    initial_cols = {"block": array().cast("array<long>"), "used": lit(0)}
    members = _extend_blocks(nodes.withColumns(initial_cols), min_shared)
    finalized = []
    for depth in range(1, min_shared):
        oversized = members.filter(col("size") > tile_size)
        if oversized.isEmpty():
            break
        parent = F.slice("block", 1, depth).alias("parent")
        children = _extend_blocks(oversized, min_shared)
        # Summing a block's size over its members gives its number of pairwise comparisons.
        costs = oversized.select(parent, "size").union(
            children.select(parent, -2 * col("size"))
        )
        halves_cost = F.sum(col("size").cast("double")) > 0
        split_parents = materialize(
            costs.groupBy("parent").agg(halves_cost.alias("split")).filter("split")
        )

        def join_split_parents(df, how):
            return join_in_blocks(
                df.select("*", parent),
                split_parents,
                ["parent"],
                compute_salt("node"),
                how,
            )

        finalized.append(join_split_parents(members, "anti").drop("parent"))
        members = materialize(join_split_parents(children, "semi").drop("parent"))
    return reduce(DataFrame.unionByName, finalized, members)


def _link_nodes_in_tile(tile: pa.Table, min_shared: int) -> pa.Table:
    """Return each linked node's weighted link count and component root within a tile."""
    days = tile["days"].combine_chunks()
    unique_days, col_indices = np.unique(days.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(days), len(unique_days)), dtype=np.float32)
    incidence[days.value_parent_indices().to_numpy(), col_indices] = 1

    # A pair that shares an earlier day outside the block key belongs to another block.
    block = tile["block"][0].as_py()
    day_weights = np.where(
        (unique_days > block[-1]) | np.isin(unique_days, block), 1, -len(unique_days)
    )
    adjacency = (incidence * day_weights.astype(np.float32)) @ incidence.T >= min_shared
    np.fill_diagonal(adjacency, False)
    is_class_block = block[0] >= HOT_DAY_OFFSET
    if not is_class_block:
        hot_incidence = incidence[:, unique_days >= HOT_DAY_OFFSET]
        adjacency &= hot_incidence @ hot_incidence.T < min_shared
    if tile["low"][0] != tile["high"][0]:
        bucket = tile["part"].to_numpy()
        adjacency &= bucket[:, None] != bucket

    root, previous_root = np.arange(len(days)), None
    while not np.array_equal(root, previous_root):
        previous_root = root
        root = np.where(adjacency, root, root[:, None]).min(axis=1)
        root = root[root]
    link_counts = adjacency @ tile["weight"].to_numpy()
    result = pa.table(
        {"node": tile["node"], "root": tile["node"].take(root), "links": link_counts}
    )
    return result.append_column(
        "of_classes", pa.repeat(is_class_block, len(days))
    ).filter(link_counts > 0)


def _settle_blocks(blocks: DataFrame, min_shared: int, tile_size: int) -> DataFrame:
    """Hash each block's nodes into buckets and compute links in one tile per pair of buckets."""
    num_buckets = ceil(col("size") / tile_size)
    tile_key = ["block", "low", "high"]
    tiles = (
        blocks.withColumn("part", pmod(xxhash64("node"), num_buckets))
        .withColumn("other", explode(sequence(lit(0).cast("long"), num_buckets - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
    )
    grouped = repartition_for_compute(tiles, *tile_key).groupBy(*tile_key)
    output_schema = "node string, root string, links long, of_classes boolean"
    return grouped.applyInArrow(
        lambda tile: _link_nodes_in_tile(tile, min_shared), output_schema
    )


def find_linked_groups(
    scored: DataFrame, *, min_shared: int = 6, tile_size: int = 512
) -> DataFrame:
    """Group linked meters into connected components, returning one row per linked meter.

    Two meters are linked if they share at least ``min_shared`` flagged days in the same region.
    """
    flagged = _flagged_days(scored, min_shared, tile_size)
    node_aggs = {"node": F.min("meter_id"), "weight": F.count("*")}
    meters = materialize(with_group_totals(flagged, ["days"], "meter_id", **node_aggs))
    nodes = meters.filter(col("meter_id") == col("node")).select(
        "node", "weight", "days"
    )
    class_members = materialize(_equivalence_classes(nodes, min_shared))
    classes = class_members.filter("node = class").select(
        "class", "class_weight", "days"
    )
    candidates = nodes.filter(col("days")[0] < HOT_DAY_OFFSET).union(classes)
    blocks = _assign_blocks(candidates, min_shared, tile_size)
    tile_links = materialize(_settle_blocks(blocks, min_shared, tile_size))

    # Meters in the same class are all linked, as are meters in the same node. Class counts already
    # include the links within a node, so add those only for nodes without a class.
    intra_class_links = classes.select(
        "class", (col("class_weight") - 1).alias("links")
    )
    class_links = intra_class_links.union(
        tile_links.filter("of_classes").select("node", "links")
    )
    class_links = class_links.groupBy("class").agg(F.sum("links").alias("links"))
    member_links = join_in_blocks(
        class_members, class_links, ["class"], compute_salt("node")
    )
    link_counts = (
        tile_links.filter("not of_classes")
        .select("node", "links")
        .union(member_links.select("node", "links"))
        .union(
            nodes.join(class_members, "node", "anti").select("node", col("weight") - 1)
        )
        .groupBy("node")
        .agg(F.sum("links").alias("direct_links"))
    )
    edges = tile_links.select("node", "root").union(
        class_members.select("node", "class")
    )
    node_groups = (
        nodes.join(link_counts, "node")
        .join(connected_components(edges), "node", "left")
        .select(
            "node",
            "weight",
            coalesce("component", "node").alias("group_id"),
            "direct_links",
        )
    )
    linked_nodes = materialize(node_groups.filter("direct_links > 0"))
    with_sizes = with_group_totals(
        linked_nodes, ["group_id"], "node", group_size=F.sum("weight")
    )
    meter_nodes = meters.select("meter_id", "node")
    meter_groups = join_in_blocks(
        meter_nodes, with_sizes, ["node"], compute_salt("meter_id")
    )
    return meter_groups.select("meter_id", "group_id", "group_size", "direct_links")
