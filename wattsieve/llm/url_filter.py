"""Classify pages using a URL blocklist and allow/block rules on hosts and path prefixes.

Each page has a few candidate join keys: its canonical URL and the host suffix and path prefix pairs
that could match a rule. A Bloom filter over all lookup keys rules out most pages without a shuffle.
The remaining candidates go through an exact join to remove false positives. The blocklist can
therefore be far larger than executor memory, while only pages that may match are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    split,
    struct,
    transform,
    when,
)

from wattsieve.functions.frames import alias_columns, single_row_frame
from wattsieve.llm.bloom import build_bloom_filter
from wattsieve.llm.frames import join_salted, store, with_computed
from wattsieve.llm.urls import canonical_url, extract_host, extract_path

RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small table of ``(verdict, host, path)`` rules, e.g. ``("block", "a.test", "/")``."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules]).cast(RULES_SCHEMA)
    return single_row_frame(spark, rules=rule_array).select(inline("rules"))


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. It can't collide with canonical URLs, which never contain ``#``."""
    return concat(host, lit("#"), path)


def _build_lookup_table(blocklist: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per join key. ``precedence`` is positive for rules and null for URLs."""
    host = extract_host(concat(lit("://"), "host"))
    path = coalesce("path", lit(""))
    verdict = when(col("verdict").isin("allow", "block"), col("verdict"))
    rule = concat(host, path)
    rule_cols = alias_columns(
        key=_rule_key(host, path),
        verdict=verdict.otherwise(
            raise_error("a rule's verdict must be allow or block")
        ),
        rule=rule,
        precedence=length(rule),
        labels=F.size(split(host, r"\.")),
        path_length=length(path),
    )
    url_cols = alias_columns(key=canonical_url(col("url")), verdict=lit("block"))
    entries = (
        rules.filter(host != "")
        .select(rule_cols)
        .unionByName(blocklist.select(url_cols), True)
    )
    grouped = entries.filter(col("key").isNotNull()).groupBy(
        entries.drop("verdict").columns
    )
    return grouped.agg(F.max("verdict").alias("verdict"))


def _candidate_join_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Return a page's canonical URL and its host suffix/path prefix keys of the given lengths."""
    labels = split("host", r"\.")
    path = col("path")
    counts = F.filter(
        lit(label_counts).cast("array<int>"), lambda count: count <= F.size(labels)
    )
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda size: size <= length(path)
    )

    def build_suffix_keys(count: Column) -> Column:
        host_suffix = array_join(F.slice(labels, -count, count), ".")
        return transform(lengths, lambda size: _rule_key(host_suffix, left(path, size)))

    rule_keys = flatten(transform(counts, build_suffix_keys))
    return array_compact(array_append(rule_keys, col("canonical_url")))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Return id, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    A page is ``listed`` if its canonical URL matches the ``url`` column of ``blocklist``.
    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches by path prefix on its
    host and all subdomains. The longest match applies, and block wins ties. If no rule matches,
    listed pages are blocked and all others are allowed, including null and malformed URLs.

    Null and duplicate blocklist entries have no effect. Every input row is classified, including
    duplicates and regardless of its id. Other columns are ignored.
    """
    lookup_df = store(_build_lookup_table(blocklist, rules))
    length_aggs = collect_set("labels"), collect_set("path_length")
    n_entries, *rule_lengths = lookup_df.agg(F.count("*"), *length_aggs).first()
    bloom = build_bloom_filter(
        lookup_df.select("key"), n_entries, max_bytes=max_filter_bytes
    )

    raw_url = col(url_col)
    url_parts = alias_columns(
        host=extract_host(raw_url),
        path=extract_path(raw_url),
        canonical_url=canonical_url(raw_url),
    )
    keyed_df = with_computed(
        pages.select(col(id_col).alias("id"), *url_parts),
        "keys",
        _candidate_join_keys(*rule_lengths),
    )
    probed_df = keyed_df.withColumn("may_hit", bloom.may_hold(col("keys")))
    candidate_keys = F.filter("keys", lambda _, idx: col("may_hit")[idx])
    indexed_df = probed_df.withColumns(
        {"keys": candidate_keys, "row": monotonically_increasing_id()}
    )
    probed_df = store(indexed_df.drop("may_hit"))

    candidates = probed_df.select("row", explode("keys").alias("key"))
    matches = join_salted(candidates, lookup_df.hint("shuffle_hash"), "key", "row")
    decisions = matches.groupBy("row").agg(
        F.max(struct("precedence", "verdict", "rule")).alias("decision"),
        bool_or(col("rule").isNull()).alias("listed"),
    )
    has_no_candidates = F.size("keys") == 0
    classified_df = probed_df.filter(~has_no_candidates).join(decisions, "row", "left")
    return classified_df.unionByName(probed_df.filter(has_no_candidates), True).select(
        col("id").alias(id_col),
        "host",
        "path",
        "decision.rule",
        coalesce("decision.verdict", lit("allow")).alias("verdict"),
        "canonical_url",
        coalesce("listed", lit(False)).alias("listed"),
    )
