"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), fitted on the full corpus.

Terminology follows the Chinese restaurant process. Each context word has a restaurant whose
customers are the tokens that follow it. Each table contributes one customer to a parent restaurant
shared by all contexts, whose base distribution is uniform over the vocabulary plus an unknown word.

A Gibbs sweep resamples the table counts of every word in every context, then in the parent. As is
usual in distributed Gibbs sampling (Newman et al., 2009), counts are resampled in parallel against
the previous sweep's restaurant totals. The model retains the seating arrangements of the final
sweeps and averages their predictions.

No words or bigrams are pruned, and only a few totals are collected to the driver. Words and bigrams
are keyed by 64-bit hashes. Random draws depend only on those hashes and the seed, so results are
unaffected by partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, octet_length

from wattsieve.llm.bigrams import ShardGrid, BigramCounts, merge_counts, tokenise_chunks
from wattsieve.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    group_indices_by_shard,
    concat_blocks,
    filter_by_kind,
    apply_per_shard,
    to_batch,
)
from wattsieve.llm.frames import shuffle_partitions, store
from wattsieve.llm.seating import draw_tables
from wattsieve.llm.text import as_text, splitmix64, sorted_distinct
from wattsieve.sources.scratch import release


@dataclass(frozen=True)
class PitmanYorSettings:
    """Priors for both levels, Gibbs chain length and target text volume per shard."""

    discount: float = 0.8
    strength: float = 1.0
    parent_discount: float = 0.6
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 42
    text_bytes_per_shard: int = 16 << 20

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength) <= 0
            or self.samples < 1
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


@dataclass(frozen=True)
class ParentTotals:
    """Aggregate counts of the parent restaurant for one seating arrangement."""

    settings: PitmanYorSettings
    vocabulary_size: int
    train_tokens: int
    customers: int
    tables: int

    def opening(self) -> float:
        """Return the weight of opening a new table for any single word."""
        weight = (
            self.settings.parent_strength + self.settings.parent_discount * self.tables
        )
        return weight / (self.vocabulary_size + 1)

    def probabilities(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return predictive probabilities for words with the given customer and table counts."""
        discounted = customers - self.settings.parent_discount * tables
        return (discounted + self.opening()) / (
            self.settings.parent_strength + self.customers
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """Sampled seating arrangements, stored as sharded blocks of sorted keys and their counts.

    A ``pairs`` block holds each bigram's customer count and mean table count across samples. A
    ``words`` block holds each word's frequency and, per sample, the table count of its context
    restaurant and its customer and table counts in the parent.
    """

    blocks: DataFrame
    grid: ShardGrid
    parents: tuple[ParentTotals, ...]


@dataclass(frozen=True)
class _Sweep:
    """Gibbs sweep state passed to tasks. Sweep 0 initialises every table count to 1."""

    grid: ShardGrid
    settings: PitmanYorSettings
    number: int = 0
    parent: ParentTotals | None = None

    def seeds(self, keys: np.ndarray) -> np.ndarray:
        seed_sequence = np.random.SeedSequence([self.settings.seed, self.number])
        return splitmix64(keys ^ seed_sequence.generate_state(1, np.uint64))


def _count_pairs(grid: ShardGrid, batches) -> Iterator:
    for _, chunk in tokenise_chunks(batches):
        pairs = chunk.pairs()[0]
        shards = group_indices_by_shard(grid.pair_shards(pairs))
        yield to_batch(
            Block(shard, "counts", 0, pairs.take(indices)) for shard, indices in shards
        )


def _sums_by_word(
    grid: ShardGrid, origin: int, kind: str, keys, places, values
) -> Iterator[Block]:
    """Sum per-bigram values by context or word and route each sum to its key's shard."""
    sums = np.bincount(places, values, len(keys)).astype(np.int64)
    for shard, indices in group_indices_by_shard(grid.word_shards(keys)):
        yield Block(shard, kind, origin, [keys[indices], sums[indices]])


def _table_sums(
    grid: ShardGrid, origin: int, kind: str, pairs: BigramCounts, tables
) -> Iterator[Block]:
    emit_sums = partial(_sums_by_word, grid, origin)
    yield from emit_sums(f"{kind} by context", pairs.contexts, pairs.context_of, tables)
    yield from emit_sums(f"{kind} by word", pairs.words, pairs.word_of, tables)


def _init_context_restaurants(grid: ShardGrid, shard: int, blocks) -> Iterator[Block]:
    """Merge a shard's bigram counts. Singletons always have one table, so they skip sampling."""
    pairs = merge_counts(
        [BigramCounts(*block.arrays) for block in blocks.pop("counts")]
    )
    singletons = np.sort(pairs.keys()[pairs.counts == 1])
    yield Block(
        shard, "pairs", shard, [singletons, *np.ones((2, len(singletons)), np.uint8)]
    )
    yield from _sums_by_word(
        grid, shard, "tokens", pairs.words, pairs.word_of, pairs.counts
    )
    yield from _table_sums(grid, shard, "first tables", pairs, None)
    repeated = pairs.take(pairs.counts > 1)
    if len(repeated.counts):
        yield Block(shard, "repeated", shard, repeated)
        yield from _table_sums(
            grid, shard, "tables", repeated, np.zeros_like(repeated.counts)
        )


def _sum_by_key(keys: np.ndarray, blocks: list[Block]) -> np.ndarray:
    sums = np.zeros(len(keys), np.int64)
    for block in blocks:
        sums[np.searchsorted(keys, block.arrays[0])] += block.arrays[1]
    return sums


def _init_parent_restaurant(sweep: _Sweep, shard: int, blocks) -> Iterator[Block]:
    """Build a vocabulary shard with the counts that stay constant across sweeps."""
    yield from blocks["repeated"]
    if blocks["tokens"]:
        keys = sorted_distinct(concat_blocks(blocks["tokens"])[0])
        static_kinds = ("tokens", "first tables by context", "first tables by word")
        counts = [_sum_by_key(keys, blocks[kind]) for kind in static_kinds]
        blocks["vocabulary"] = [Block(shard, "vocabulary", shard, [keys, *counts])]
        yield from blocks["vocabulary"]
        yield from _reseat_parent(sweep, shard, blocks)


def _reseat_contexts(sweep: _Sweep, shard: int, blocks) -> Iterator[Block]:
    """Resample table counts for a shard's repeated bigrams and emit sums of ``tables - 1``."""
    pairs = BigramCounts(*blocks["repeated"][0].arrays)
    settings = sweep.settings
    (context_tables,) = concat_blocks(blocks["context totals"])
    parent_probs = sweep.parent.probabilities(*concat_blocks(blocks["parent seats"]))
    backoff_weights = settings.strength + settings.discount * context_tables
    new_table_weights = backoff_weights[pairs.context_of] * parent_probs[pairs.word_of]
    tables = draw_tables(
        pairs.counts, new_table_weights, settings.discount, sweep.seeds(pairs.keys())
    )
    yield Block(shard, "pair seating", sweep.number, [tables])
    yield from _table_sums(sweep.grid, shard, "tables", pairs, tables - 1)


def _reseat_parent(sweep: _Sweep, shard: int, blocks) -> Iterator[Block]:
    """Resample a shard's parent table counts and send the new totals to the bigram shards."""
    yield from blocks["pair seating"]
    for vocabulary in blocks["vocabulary"]:
        keys, tokens, first_by_context, first_by_word = vocabulary.arrays
        context_tables = first_by_context + _sum_by_key(
            keys, blocks["tables by context"]
        )
        customers = first_by_word + _sum_by_key(keys, blocks["tables by word"])
        tables = np.ones_like(customers)
        if sweep.parent is not None:
            new_table_weights = np.full(len(keys), sweep.parent.opening())
            seeds = sweep.seeds(keys)
            tables = draw_tables(
                customers, new_table_weights, sweep.settings.parent_discount, seeds
            )
        totals = [len(keys), tokens.sum(), customers.sum(), tables.sum()]
        seating = [context_tables, customers, tables]
        yield Block(shard, "word seating", sweep.number, seating, totals)
        for request in blocks["tables by context"]:
            indices = np.searchsorted(keys, request.arrays[0])
            yield Block(
                request.origin, "context totals", shard, [context_tables[indices]]
            )
        for request in blocks["tables by word"]:
            indices = np.searchsorted(keys, request.arrays[0])
            yield Block(
                request.origin,
                "parent seats",
                shard,
                [customers[indices], tables[indices]],
            )


def _gather_samples(shard: int, blocks) -> Iterator[Block]:
    for repeated in blocks["repeated"]:
        pairs = BigramCounts(*repeated.arrays)
        keys = pairs.keys()
        order = np.argsort(keys)
        tables = np.mean([block.arrays[0] for block in blocks["pair seating"]], axis=0)
        yield Block(
            shard, "pairs", shard, [keys[order], pairs.counts[order], tables[order]]
        )
    for vocabulary in blocks["vocabulary"]:
        seatings = [
            counts for block in blocks["word seating"] for counts in block.arrays
        ]
        yield Block(shard, "words", shard, [*vocabulary.arrays[:2], *seatings])


def _parent_totals(seating: DataFrame, settings: PitmanYorSettings) -> ParentTotals:
    sums = seating.agg(*[F.sum(get("totals", i)) for i in range(4)]).first()
    return ParentTotals(settings, *(total or 0 for total in sums))


def fit_pitman_yor(
    docs: DataFrame,
    settings: PitmanYorSettings = PitmanYorSettings(),
    text: str = "text",
) -> PitmanYorModel:
    """Fit a Pitman-Yor model on all tokens in ``docs``.

    Text is split on whitespace, with ASCII letters lowercased and an end token appended. Null text
    is treated as empty, and rows are not deduplicated. If there are no rows, the model contains
    only the unknown word, with probability 1.
    """
    texts = docs.select(lit(0).alias("id"), as_text(text).alias("text"))
    total_bytes = docs.agg(F.sum(octet_length(text) + 1)).first()[0] or 0
    min_shards = max(
        shuffle_partitions(docs.sparkSession),
        total_bytes / settings.text_bytes_per_shard,
    )
    grid = ShardGrid(math.ceil(math.sqrt(min_shards)))

    counts = texts.mapInArrow(partial(_count_pairs, grid), BLOCK_SCHEMA)
    context_blocks = store(
        apply_per_shard([counts], partial(_init_context_restaurants, grid))
    )
    pending = context_blocks.filter(col("kind") != "pairs")
    initial = seating = store(
        apply_per_shard(
            [pending], partial(_init_parent_restaurant, _Sweep(grid, settings))
        )
    )
    singletons = store(filter_by_kind(context_blocks, "pairs"))
    release(context_blocks)
    parents = [_parent_totals(initial, settings)]
    seatings = []
    for iteration in range(1, settings.burn_in + settings.samples + 1):
        sweep = _Sweep(grid, settings, iteration, parents[-1])
        totals = filter_by_kind(seating, "context totals", "parent seats")
        tables = apply_per_shard(
            [filter_by_kind(initial, "repeated"), totals],
            partial(_reseat_contexts, sweep),
        )
        words = apply_per_shard(
            [filter_by_kind(initial, "vocabulary"), tables],
            partial(_reseat_parent, sweep),
        )
        seatings.append(seating := store(words))
        parents.append(_parent_totals(seating, settings))
        if len(seatings) > settings.samples:
            release(seatings.pop(0))

    samples = [
        filter_by_kind(seating, "pair seating", "word seating") for seating in seatings
    ]
    static_blocks = filter_by_kind(initial, "repeated", "vocabulary")
    sampled = store(apply_per_shard([static_blocks, *samples], _gather_samples))
    release(initial, *seatings)
    return PitmanYorModel(
        singletons.union(sampled), grid, tuple(parents[-settings.samples :])
    )
