"""Select rows at or above a high quantile without processing the rest row by row.

The quantile is unknown until every row is scored. Each task therefore writes its top-scoring rows
directly and packs the rest into payloads tagged with their row count and maximum score. A payload
is unpacked if that score could reach the quantile, and is otherwise only counted. The distribution
of scores across tasks affects how many payloads are unpacked, but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from wattsieve.functions import parcels
from wattsieve.functions.quantiles import quantile_lower_bound
from wattsieve.functions.series import SeriesPipeline
from wattsieve.sources.scratch import materialize

ROWS_PER_PAYLOAD = 250_000
PAYLOAD_SCHEMA = "_parcel binary, _size bigint, _highest double"
# Scores vary across tasks, so each leaves this multiple of the global tail fraction unpacked.
MARGIN = 3
# Unpacked rows between payloads also prevent a reader from loading many payloads in one batch.
MIN_SHARE = 0.01


def _split_tail_and_pack(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    score: str,
    flag: str,
    share: float,
) -> Iterator[pa.RecordBatch]:
    """Emit flagged rows and the top ``share`` of rows by score; pack the remaining scored rows."""
    for table in parcels.rebatch(
        (batch.select(columns) for batch in batches), ROWS_PER_PAYLOAD
    ):
        scores = table[score].to_numpy()
        valid_scores = scores[~np.isnan(scores)]
        # Keep two extra rows, since the quantile is interpolated between two scores.
        cutoff_idx = int(len(valid_scores) * (1 - share)) - 2
        is_below_cutoff = scores < (
            np.partition(valid_scores, cutoff_idx)[cutoff_idx]
            if cutoff_idx > 0
            else -np.inf
        )
        is_flagged = table[flag].fill_null(False).to_numpy()
        low_score_rows = table.filter(is_below_cutoff & ~is_flagged)
        payload_row = {
            "_parcel": [parcels.pack(low_score_rows)],
            "_size": [len(low_score_rows)],
            "_highest": [low_score_rows[score].to_numpy().max(initial=-np.inf)],
        }
        tail_rows = table.filter(is_flagged | ~(is_below_cutoff | np.isnan(scores)))
        output_tables = tail_rows, pa.table(payload_row)[: len(low_score_rows)]
        yield from pa.concat_tables(
            output_tables, promote_options="default"
        ).to_batches()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["_parcel"]:
            yield from parcels.unpack(payload).to_batches(parcels.ROWS_PER_BATCH)


def upper_tail(
    pipeline: SeriesPipeline,
    columns: Sequence[str],
    score: str,
    level: float,
    flag: str,
) -> tuple[DataFrame, int]:
    """Run the pipeline once; return the materialized tail rows and the number of omitted scores.

    The result includes every row whose ``flag`` is true, and every row whose ``score`` reaches the
    ``level`` quantile or is needed to interpolate it. All omitted scores are below those scores.
    """
    schema = pipeline.schema()
    share = max(MARGIN * (1 - level), MIN_SHARE)
    row_schema = StructType(
        [StructField(name, schema[name].dataType) for name in columns]
    )
    step = partial(
        _split_tail_and_pack, columns=columns, score=score, flag=flag, share=share
    )
    combined_schema = StructType([*row_schema, *StructType.fromDDL(PAYLOAD_SCHEMA)])
    materialized_df = materialize(pipeline.ending_in(step, combined_schema))

    tail_df = materialized_df.filter(col("_size").isNull()).select(*columns)
    packed_count, max_packed_score = materialized_df.agg(
        F.sum("_size"), F.max("_highest")
    ).first()
    if not packed_count:
        return tail_df, 0
    # The actual packed scores can only raise the quantile, so this is a safe lower bound.
    lower_bound = quantile_lower_bound(tail_df, score, level, packed_count)
    if max_packed_score < lower_bound:
        return tail_df, packed_count
    candidates_df = materialized_df.filter(col("_highest") >= lower_bound)
    unpacked_df = materialize(
        candidates_df.select("_parcel").mapInArrow(_unpack_batches, row_schema)
    )
    return tail_df.unionByName(unpacked_df), packed_count - unpacked_df.count()
