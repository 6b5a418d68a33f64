"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a shuffled queue of its documents, which may be repeated for several epochs. A
document's virtual finish time is its source's cumulative word count, inclusive, divided by the
source's target. Sorting by that time interleaves the sources, so the target proportions hold for
every contiguous range of the mix as well as overall. The mix is truncated at the word budget.

Documents are never split, so one that exceeds its source's remaining target would cause
head-of-line blocking. It is moved behind the documents that still fit.

All running totals are range-partitioned, so no source is processed by a single task. Only ids and
sizes are sorted; the texts are joined to the final schedule.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import with_running_totals, with_row_numbers
from wattsieve.functions.skew import join_lookup
from wattsieve.llm.frames import (
    join_salted,
    null_safe_key,
    store,
    unused_column_name,
    with_struct_fields,
)
from wattsieve.llm.text import measure_texts
from wattsieve.sources.scratch import materialize_and_clean_up, release

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Word budget (the corpus size by default) and maximum number of epochs per document.

    A source keeps its shuffled order unless a long document would leave it short by more than the
    fraction ``tolerated_shortfall`` of its target.
    """

    budget_words: int | None = None
    max_epochs: int = 3
    seed: int = 42
    tolerated_shortfall: float = 0.01

    def __post_init__(self):
        if self.max_epochs < 1 or (self.budget_words or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and budget_words not negative"
            )
        if not 0 <= self.tolerated_shortfall <= 1:
            raise ValueError("tolerated_shortfall must lie between 0 and 1")


def explicit_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name; the key None matches documents with a null source."""
    source = col("source")
    cases = [
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(float(others)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by name with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_numbers(sources_df, [asc_nulls_last("source")], "place")
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", get(lit([float(w) for w in weights]), weight_idx)
        )

    return assign_weights


def _row_key(id_col: str, source: str, text: str) -> Column:
    return null_safe_key(id_col, source, xxhash64(text))


@dataclass(frozen=True)
class MixPlan:
    """The documents selected for the mix and their positions in it.

    ``documents`` has one row per distinct id, source and text; ``turns`` lists its scheduled epochs
    and positions. Duplicates on that key are scheduled together, and each counts towards the sizes.
    """

    documents: DataFrame
    identity: str
    source: str
    text: str

    def usage(self) -> DataFrame:
        """Return id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` per input row."""
        exploded_df = self.documents.withColumn(
            "row", explode(sequence(lit(1), "rows"))
        )
        copies = size("turns").cast("long")
        words_used = (copies * col("size")).alias("taken")
        id_col = col("key.part0").alias(self.identity)
        return exploded_df.select(
            id_col, "size", "source_size", "target", words_used, copies.alias("copies")
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return one ``docs`` row per scheduled occurrence, with ``epoch`` and ``mix_position``.

        Sorting by ascending position gives the training order. Existing columns with these two
        names are replaced.
        """
        key_col = unused_column_name(docs, "key")
        schedule_col = unused_column_name(docs, "turns")
        selected_df = (
            self.documents.filter(size("turns") > 0)
            .select("key", "turns")
            .toDF(key_col, schedule_col)
        )
        join_condition = _row_key(self.identity, self.source, self.text) == col(key_col)
        mixed_df = docs.join(selected_df, join_condition).withColumn(
            schedule_col, explode(schedule_col)
        )
        return with_struct_fields(mixed_df, col(schedule_col)).drop(
            key_col, schedule_col
        )


def _with_targets(sources_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity."""
    capacity = max_epochs * col("source_size")
    weight = greatest("weight", lit(0.0))
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= weight * words_per_weight
        exhausted_words, active_weight = sources_df.agg(
            F.sum(when(is_exhausted, capacity)), F.sum(when(~is_exhausted, weight))
        ).first()
        next_words_per_weight = (
            (budget - (exhausted_words or 0)) / active_weight if active_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            return sources_df.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _build_epoch_queues(queued_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document and epoch; ``served`` is its source's running word total."""
    eligible_df = queued_df.withColumn("words", col("size") * col("rows"))
    eligible_df = eligible_df.filter((col("words") > 0) & (col("target") > 0))
    shuffle_order = [xxhash64(lit(settings.seed), "key"), "key"]
    first_epoch_df = store(
        with_running_totals(
            eligible_df, shuffle_order, {"served": col("words")}, by=["queue"]
        )
    )
    entries_df = first_epoch_df.withColumn(
        "epoch", explode(sequence(lit(1), lit(settings.max_epochs)))
    )
    cumulative_words = (col("epoch") - 1) * col("source_size") + col("served")
    return entries_df.select(
        "queue", "target", "key", "epoch", "words", cumulative_words.alias("served")
    )


def _blocked_queues(entries_df: DataFrame, tolerated_shortfall: float) -> DataFrame:
    """Find queues that fall short although a later document fits, with the words ``reached``."""
    is_within_target = col("served") <= col("target")
    aggregates = alias_columns(
        reached=F.max(when(is_within_target, col("served")).otherwise(0)),
        shortest=F.min(when(~is_within_target, col("words"))),
    )
    shortfall = col("target") - col("reached")
    is_blocked = (shortfall > tolerated_shortfall * col("target")) & (
        col("shortest") <= shortfall
    )
    return (
        entries_df.groupBy("queue", "target")
        .agg(*aggregates)
        .filter(is_blocked)
        .select("queue", "reached")
    )


def _unblock_queues(entries_df: DataFrame, tolerated_shortfall: float) -> DataFrame:
    """Reorder blocked queues so that documents that fit the remaining target come first.

    Each pass reduces every blocked queue's shortfall. Entries within the target are not moved.
    """
    while n_blocked := (
        blocked_df := store(_blocked_queues(entries_df, tolerated_shortfall))
    ).count():
        joined_df = join_lookup(
            entries_df, blocked_df, ["queue"], "key", "left", n_blocked
        )
        needs_reorder = col("reached").isNotNull() & (col("served") > col("target"))
        order = [col("words") > col("target") - col("reached"), "served"]
        reordered_df = with_running_totals(
            joined_df.filter(needs_reorder),
            order,
            {"since": col("words")},
            by=["queue"],
        )
        reordered_df = reordered_df.withColumn("served", col("reached") + col("since"))
        unchanged_df = joined_df.filter(~needs_reorder)
        previous_df = entries_df
        entries_df = store(
            unchanged_df.select(entries_df.columns).union(
                reordered_df.select(entries_df.columns)
            )
        )
        release(previous_df, blocked_df)
    return entries_df


def _schedule(queued_df: DataFrame, budget: int, settings: MixSettings) -> DataFrame:
    """Return each selected ``key`` with its scheduled epochs and positions in ``turns``."""
    entries_df = _unblock_queues(
        _build_epoch_queues(queued_df, settings), settings.tolerated_shortfall
    )
    finish_time = col("served") / col("target")
    timed_df = entries_df.select("key", "epoch", "words", finish_time.alias("finish"))
    totals = {"spent": col("words"), "mix_position": lit(1)}
    mixed_df = with_running_totals(timed_df, ["finish", "key", "epoch"], totals).filter(
        col("spent") <= budget
    )
    occurrences = sort_array(collect_list(struct("epoch", "mix_position")))
    return mixed_df.groupBy("key").agg(occurrences.alias("turns"))


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixPlan:
    """Build the mix schedule. A text's size is its number of whitespace-separated words.

    A source's target is its weighted share of the budget, capped at ``max_epochs`` times its size.
    The mix never exceeds the budget. A source's shortfall is smaller than its longest document, and
    at most ``tolerated_shortfall`` if a remaining document would fit. Null is treated as its own
    source. Null texts and texts with no words have size 0 and are never selected, nor are sources
    without a positive weight. Ties are broken by id, so the result is deterministic.
    """

    def build_plan() -> DataFrame:
        word_counts = measure_texts(
            text, lambda texts: {"words": texts.word_counts()}, "words bigint"
        )
        sizes_df = docs.select(
            _row_key(id_col, source, text), null_safe_key(source), word_counts["words"]
        )
        sizes_df = sizes_df.toDF("key", "queue", "size")
        sizes_df = store(
            sizes_df.groupBy(sizes_df.columns).agg(count("*").alias("rows"))
        )
        totals = alias_columns(
            source_size=F.sum(col("size") * col("rows")), n_rows=count("*")
        )
        sources_df = (
            sizes_df.groupBy("queue")
            .agg(*totals)
            .withColumn("source", col("queue.part0"))
        )
        sources_df = store(weighting(sources_df))
        budget = settings.budget_words
        if budget is None:
            budget = sources_df.agg(F.sum("source_size")).first()[0] or 0
        targets_df = _with_targets(sources_df, budget, settings.max_epochs)
        targets_df = targets_df.select("queue", "source_size", "target")
        queued_df = store(join_salted(sizes_df, targets_df, "queue", "key", sources_df))
        plan_df = queued_df.join(_schedule(queued_df, budget, settings), "key", "left")
        return plan_df.withColumn("turns", coalesce("turns", array()))

    return MixPlan(
        materialize_and_clean_up(docs.sparkSession, build_plan), id_col, source, text
    )
