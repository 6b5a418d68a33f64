"""Test near-duplicate grouping against exact all-pairs Jaccard similarity of shingle sets."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    generate_text,
    read,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import simulate_large_cluster, make_df, collect_sorted
from wattsieve.llm import open_buckets, queries
from wattsieve.llm.frames import with_struct_fields
from wattsieve.llm.minhash import MinHashSettings, sketch
from wattsieve.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = split_on_whitespace(ascii_lower(text))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def reference_groups(texts: dict, threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            match_id for shingle in doc_shingles for match_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def replace_words(text, positions, replacement):
    return " ".join(
        f"{replacement}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def test_query_matches_all_pairs_reference(spark, corpus):
    expected = reference_groups(
        read(corpus, "documents").set_index("doc_id")["text"].to_dict(), 85
    )
    assert collect_sorted(queries.near_duplicate_documents(spark, corpus)) == expected
    assert sum(not is_kept for *_, is_kept in expected) > 50


def test_minhash_signatures_approximate_jaccard_similarity(spark):
    texts = [
        replace_words(generate_text(0, 1000), range(0, 1000, step), "x")
        for step in (2000, 100, 20, 10, 4)
    ]
    sketches = with_struct_fields(
        documents(spark, texts), sketch("text", MinHashSettings())
    )
    signatures = np.array(
        [row[1] for row in collect_sorted(sketches, "doc_id", "signature")]
    )
    first, *others = map(shingles, texts)
    similarities = [len(first & other) / len(first | other) for other in others]
    np.testing.assert_allclose(
        (signatures[1:] == signatures[0]).mean(axis=1), similarities, atol=0.09
    )


def test_near_threshold_clusters_and_transitive_chains_match_reference(spark):
    rng = np.random.default_rng(3)
    base_text = generate_text(1, 150)
    # Drawing edits from a few positions yields many copies that match each other but no bucket centre.
    texts = [
        replace_words(base_text, rng.choice(range(5, 150, 7), 4, replace=False), "x")
        for _ in range(150)
    ]
    chain_words = generate_text(2, 600).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    # The first pair shares exactly 80 of 100 shingles; the second pair shares 79.
    texts += [
        " ".join(generate_text(seed, 104).split()[:n])
        for seed, n in ((3, 104), (3, 84), (4, 104), (4, 83))
    ]
    texts += [generate_text(5)] * 100 + [
        "two words",
        "TWO\twords",
        "two words more",
        "",
        "",
        None,
    ]
    texts = dict(zip(rng.permutation(len(texts)).tolist(), texts))
    settings = MinHashSettings(docs_per_block=16, shingles_per_block=1500)
    with simulate_large_cluster(spark):
        groups_df = near_duplicate_groups(documents(spark, texts), settings).drop(
            "occurrences"
        )
    assert collect_sorted(groups_df) == reference_groups(texts, 80)


def test_resolves_near_duplicates_and_shared_passages_without_block_comparisons(
    spark, monkeypatch
):
    original_tiles = open_buckets._tiles
    neighbour_counts = []

    def spy_on_tiles(neighbours, settings):
        neighbour_counts.append(neighbours.count())
        return original_tiles(neighbours, settings)

    monkeypatch.setattr(open_buckets, "_tiles", spy_on_tiles)
    texts = [replace_words(generate_text(1, 200), [n % 200], n) for n in range(400)]
    texts += [f"{generate_text(2, 100)} {n} {generate_text(n, 20)}" for n in range(400)]
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert collect_sorted(groups_df.filter("kept"), "doc_id") == [
        (0,),
        *zip(range(400, 800)),
    ]
    assert neighbour_counts == [0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        ("b", generate_text(1)),
        ("a", generate_text(1).upper()),
        ("a", generate_text(1).upper()),
        ("c", generate_text(2)),
    ]
    rows += [(None, generate_text(2)), ("d", None), ("e", None)]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id string, text string"))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df) == collect_sorted(
        docs.filter("not doc_id <=> 'b'").distinct()
    )


def test_settings_validate_threshold_and_derive_band_count():
    with pytest.raises(ValueError):
        MinHashSettings(threshold=0)
    assert [MinHashSettings(threshold).bands() for threshold in (1, 0.85)] == [1, 30]
