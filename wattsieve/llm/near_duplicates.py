"""Near-duplicate document detection using MinHash with LSH banding (Broder, 1997).

No step enumerates all pairs in a bucket, so this scales even if a third of the corpus is copies of
one text:

1. Documents with identical shingle sets are linked to the smallest id, and only that one proceeds.
2. Bucket members are compared only with the bucket's centre: first by signature, then by full
   shingle set. Alternating large-star/small-star rounds turn the edges into connected components.
3. Buckets that still span multiple components are resolved exactly; see ``open_buckets``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    coalesce,
    collect_list,
    count,
    explode,
    inline,
    min_by,
    size,
    struct,
    xxhash64,
    zip_with,
)

from wattsieve.functions.components import connected_components
from wattsieve.functions.skew import broadcast_if_small, join_lookup
from wattsieve.llm.frames import (
    quoted_col,
    join_salted,
    store,
    with_struct_fields,
    with_key_totals,
)
from wattsieve.llm.minhash import MinHashSettings, shingle_set, sketch
from wattsieve.llm.open_buckets import find_cross_component_edges
from wattsieve.sources.scratch import materialize_and_clean_up


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one MinHash sketch and the row count for each id."""
    sketched = with_struct_fields(texts, sketch("text", settings))
    min_sketch = F.min(
        struct("version", "n_shingles", "digest", "buckets", "signature")
    )
    by_id = sketched.groupBy("id").agg(
        min_sketch.alias("chosen"), count("*").alias("occurrences")
    )
    return by_id.select("id", "occurrences", "chosen.*")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("id", "digest")
    grouped = with_key_totals(
        digests, "digest", "id", F.col("n_rows") > 1, original=F.min("id")
    )
    return grouped.filter(F.col("id") != F.col("original")).select("id", "original")


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, id, n_rows, centre)`` for buckets with more than one member.

    The centre is the member with the largest total bucket size across all bands. Among edited
    copies of a text, that is the least edited one, which is similar to most of the others.
    """
    members = unique_sketches.select("id", explode("buckets").alias("bucket"))
    shared = with_key_totals(members, "bucket", "id", F.col("n_rows") > 1)
    buckets = collect_list("bucket")
    neg_centrality = -F.sum("n_rows")
    docs = store(
        shared.groupBy("id").agg(
            buckets.alias("buckets"), neg_centrality.alias("remoteness")
        )
    )
    members = docs.select("id", "remoteness", explode("buckets").alias("bucket"))
    centre = F.min(struct("remoteness", "id"))["id"]
    return with_key_totals(members, "bucket", "id", centre=centre).drop("remoteness")


def _filter_pairs(pairs: DataFrame, values: DataFrame, condition: Column) -> DataFrame:
    """Filter ``(id, centre)`` pairs by a condition on their values, ``own`` and ``central``."""
    joined = join_salted(
        pairs.join(values.toDF("id", "own"), "id"),
        values.toDF("centre", "central"),
        "centre",
        "id",
        pairs.groupBy("centre").agg(count("*").alias("n_rows")),
    )
    return joined.filter(condition).select("id", "centre")


def _semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(keys), keys.columns, "semi")


def _find_duplicate_components(
    texts: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``(id, component)`` rows. The smallest id of each group may be omitted."""
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    exact_duplicates = store(_find_exact_duplicates(non_empty))
    members = store(
        _find_shared_buckets(
            non_empty.join(broadcast_if_small(exact_duplicates), "id", "anti")
        )
    )
    non_centres = members.filter(F.col("id") != F.col("centre"))

    candidates = store(non_centres.select("id", "centre").distinct())
    agreement = size(
        array_remove(zip_with("own", "central", lambda a, b: a == b), False)
    )
    signatures = non_empty.select("id", "signature")
    is_match = agreement >= settings.least_agreement()
    signature_matches = store(_filter_pairs(candidates, signatures, is_match))

    ids_to_verify = signature_matches.select(explode(array("id", "centre")).alias("id"))
    ids_to_verify = ids_to_verify.union(
        non_centres.filter(F.col("n_rows") > 2).select("id")
    )
    text_keys = store(
        non_empty.select("id", "version").join(ids_to_verify.distinct(), "id")
    )
    texts_to_verify = _semi_join(texts, text_keys).dropDuplicates(["id"])
    shingle_sets = store(
        texts_to_verify.select("id", shingle_set("text", settings).alias("shingles"))
    )
    sizes = [
        size(col).cast("long") for col in (array_intersect("own", "central"), "own")
    ]
    edges = _filter_pairs(
        signature_matches, shingle_sets, settings.are_similar(*sizes, size("central"))
    )

    components = store(
        connected_components(edges.union(exact_duplicates)).toDF("id", "component")
    )
    cross_edges = find_cross_component_edges(
        non_centres.filter("n_rows > 2"), components, shingle_sets, settings
    )
    merged = store(connected_components(cross_edges).toDF("component", "merged"))
    non_roots = components.filter(F.col("id") != F.col("component"))
    relabelled = join_lookup(non_roots, merged, ["component"], "id", "left")
    component = coalesce("merged", "component").alias("component")
    return relabelled.select("id", component).union(merged)


def near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    identity: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per id, with ``n_shingles``, ``component_id``, ``kept`` and ``occurrences``.

    Two documents are linked if the Jaccard similarity of their word shingle sets meets the
    threshold. Text is split on whitespace, with ASCII letters lowercased. ``component_id`` is the
    smallest id in the connected component, and only that document is marked ``kept``.

    A text shorter than the shingle size forms a single shingle; a null text or one with no words
    is never linked. Rows that share an id count as ``occurrences`` of one document, represented by
    the text with the smallest hash. Rows with a null id are excluded. Other columns are ignored.
    """
    texts = docs.filter(F.col(identity).isNotNull())
    texts = texts.select(identity, xxhash64(text), text).toDF("id", "version", "text")

    def build_groups() -> DataFrame:
        sketches = store(_compute_sketches(texts, settings))
        component = coalesce("component", "id")
        return sketches.join(
            _find_duplicate_components(texts, sketches, settings), "id", "left"
        ).select(
            F.col("id").alias(identity),
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
            "occurrences",
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    identity: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all columns unchanged.

    Rows with a null id are always retained.
    """
    groups = near_duplicate_groups(docs, settings, identity, text)
    is_repeated = F.col("occurrences") > 1
    excluded_ids = groups.filter(~F.col("kept") | is_repeated).select(identity)
    columns = [quoted_col(name) for name in docs.columns]
    unique_docs = docs.join(broadcast_if_small(excluded_ids), identity, "anti").select(
        columns
    )
    repeated_ids = groups.filter(F.col("kept") & is_repeated).select(identity)
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = array(min_by(struct(columns), xxhash64(text)))
    deduplicated = (
        _semi_join(docs, repeated_ids)
        .groupBy(identity)
        .agg(first_row)
        .toDF("id", "first")
    )
    return unique_docs.union(deduplicated.select(inline("first")))
