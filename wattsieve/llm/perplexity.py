"""Perplexity scoring with a Pitman-Yor model that is too large to broadcast.

Each chunk of texts looks up its distinct words and bigrams in the model's shards, then scores its
tokens from the responses. Even a bigram that makes up a third of the corpus is therefore looked up
only once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from wattsieve.llm import blocks
from wattsieve.llm.bigrams import TokenChunk, ShardGrid, BigramCounts, tokenise_chunks
from wattsieve.llm.blocks import Block
from wattsieve.llm.frames import store
from wattsieve.llm.pitman_yor import ParentTotals, PitmanYorModel
from wattsieve.llm.text import as_text, sizes_to_offsets, look_up, segment_sums
from wattsieve.sources.scratch import release

SCORES_SCHEMA = (
    "n_tokens bigint, n_known bigint, unigram_log10 double, log10_probability double"
)


def _tokenise(batches) -> Iterator[pa.RecordBatch]:
    for ids, chunk in tokenise_chunks(batches):
        id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
        yield pa.record_batch({"ids": id_list, "arrays": [blocks.pack(chunk)]})


def _pairs_by_shard(
    grid: ShardGrid, pairs: BigramCounts
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard with its bigram indices and keys, in request order (sorted by key)."""
    keys = pairs.keys()
    for shard, indices in blocks.group_indices_by_shard(grid.pair_shards(pairs)):
        indices = indices[np.argsort(keys[indices])]
        yield shard, indices, keys[indices]


def _request_pairs(grid: ShardGrid, number: int, chunk: TokenChunk) -> Iterator[Block]:
    for shard, _, keys in _pairs_by_shard(grid, chunk.pairs()[0]):
        yield Block(shard, "wanted", number, [keys])


def _request_words(grid: ShardGrid, number: int, chunk: TokenChunk) -> Iterator[Block]:
    for shard, indices in blocks.group_indices_by_shard(grid.word_shards(chunk.words)):
        yield Block(shard, "wanted", number, [chunk.words[indices]])


def _look_up_pairs(
    parents: Sequence[ParentTotals], shard: int, held
) -> Iterator[Block]:
    """Look up each bigram's discounted count, ``customers - discount * tables``; 0 if unseen."""
    discount = parents[0].settings.discount
    discounted = [
        (b.arrays[0], b.arrays[1] - discount * b.arrays[2])
        for b in held.pop("pairs", [])
    ]
    for request in held["wanted"]:
        (keys,) = request.arrays
        weights = sum(
            (look_up(*part, keys) for part in discounted), np.zeros(len(keys))
        )
        values, indices = np.unique(weights, return_inverse=True)
        yield Block(request.origin, "pairs", shard, [values, indices.astype(np.int32)])


def _look_up_words(
    parents: Sequence[ParentTotals], shard: int, held
) -> Iterator[Block]:
    """Look up all counts for each word; out-of-vocabulary words get zeros."""
    empty_arrays = [np.zeros(0, np.int64)] * (2 + 3 * len(parents))
    keys, *counts = held["words"][0].arrays if held["words"] else empty_arrays
    counts = np.column_stack(counts)
    for request in held["wanted"]:
        values = look_up(keys, counts, request.arrays[0])
        yield Block(
            request.origin,
            "words",
            shard,
            values.T.astype(np.min_scalar_type(values.max())),
        )


def _run_sharded_lookup(
    model: PitmanYorModel, tokenised: DataFrame, kind: str, request_fn, lookup_fn
) -> DataFrame:
    """Route each chunk's lookup requests to the model's shards and materialise the responses."""
    grid = model.grid

    def build_requests(batches):
        for batch in batches:
            for chunk_id, packed in zip(batch["shard"], batch["arrays"]):
                chunk = TokenChunk(*blocks.unpack(packed.as_py()))
                yield blocks.to_batch(request_fn(grid, chunk_id.as_py(), chunk))

    requests = tokenised.drop("ids").mapInArrow(build_requests, blocks.BLOCK_SCHEMA)
    model_blocks = blocks.filter_by_kind(model.blocks, kind)
    return store(
        blocks.apply_per_shard(
            [model_blocks, requests], partial(lookup_fn, model.parents)
        )
    )


def _mean_predictions(
    parents: Sequence[ParentTotals], pairs: BigramCounts, discounted, counts, seatings
):
    """Return each bigram's predictive probability, averaged over the Gibbs samples."""
    settings = parents[0].settings
    backoff = np.zeros(len(discounted))
    for i, parent in enumerate(parents):
        context_tables, customers, tables = seatings[3 * i : 3 * i + 3]
        backoff_weights = settings.strength + settings.discount * context_tables
        parent_probs = parent.probabilities(customers, tables)
        backoff += backoff_weights[pairs.context_of] * parent_probs[pairs.word_of]
    # Each occurrence of a word is also a context, so its count equals its restaurant's customers.
    return (discounted + backoff / len(parents)) / (settings.strength + counts)[
        pairs.context_of
    ]


def _score_chunk(
    grid: ShardGrid,
    parents: Sequence[ParentTotals],
    chunk_table: pa.Table,
    responses: pa.Table,
):
    chunk = TokenChunk(*blocks.unpack(chunk_table["arrays"][0].as_py()))
    by_kind = blocks.group_by_kind(responses)
    pairs, pair_indices = chunk.pairs()
    discounted = np.empty(len(pairs.counts))
    for (_, indices, _), block in zip(
        _pairs_by_shard(grid, pairs), by_kind["pairs"], strict=True
    ):
        discounted[indices] = block.arrays[0][block.arrays[1]]
    counts, *seatings = (
        array.astype(np.float64) for array in blocks.concat_blocks(by_kind["words"])
    )
    bigram_probs = _mean_predictions(parents, pairs, discounted, counts, seatings)
    unigram_probs = (counts + 1) / (
        parents[0].train_tokens + parents[0].vocabulary_size + 1
    )
    offsets = sizes_to_offsets(chunk.lengths)
    return pa.table(
        {
            "id": chunk_table["ids"][0].values,
            "n_tokens": chunk.lengths,
            "n_known": segment_sums((counts > 0)[chunk.tokens], offsets),
            "unigram_log10": segment_sums(
                np.log10(unigram_probs)[chunk.tokens], offsets
            ),
            "log10_probability": segment_sums(
                np.log10(bigram_probs)[pair_indices], offsets
            ),
        }
    )


def score_perplexity(
    docs: DataFrame, model: PitmanYorModel, identity: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score the full text of every input row, including rows with duplicate or null ids.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``log10_probability``,
    ``perplexity`` and ``unigram_log10``, a unigram baseline with add-one smoothing. Null text is
    treated as empty, and empty text still has an end token. Other columns are ignored.
    """
    grid = model.grid
    parents = model.parents
    id_type = docs.schema[identity].dataType
    texts = docs.select(col(identity).alias("id"), as_text(text).alias("text"))
    chunk_schema = StructType().add("ids", ArrayType(id_type)).add("arrays", "binary")
    tokenised = texts.mapInArrow(_tokenise, chunk_schema)
    tokenised = store(tokenised.withColumn("shard", monotonically_increasing_id()))
    # Run the lookups sequentially so their shuffles never need disk space at the same time.
    pairs = _run_sharded_lookup(
        model, tokenised, "pairs", _request_pairs, _look_up_pairs
    )
    words = _run_sharded_lookup(
        model, tokenised, "words", _request_words, _look_up_words
    )

    def score_chunk(chunk_table, responses):
        return _score_chunk(grid, parents, chunk_table, responses)

    schema = StructType(
        StructType().add("id", id_type).fields
        + StructType.fromDDL(SCORES_SCHEMA).fields
    )
    cogrouped = tokenised.groupBy("shard").cogroup(pairs.union(words).groupBy("shard"))
    scores = store(cogrouped.applyInArrow(score_chunk, schema))
    release(tokenised, pairs, words)
    perplexity = F.pow(10.0, -col("log10_probability") / col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", identity)
