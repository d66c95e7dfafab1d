"""Spark utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    spark_partition_id,
    when,
)

from barloom.llm.words import slices
from barloom.sources.workspace import cached, materialize

# Assumes rows of a few numeric columns, which keeps the broadcast hash table around 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 50_000
PIECE_CELLS = 2**14
TASKS_PER_SUBTOTAL = 512


def text_score(
    text: Column | str, score_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Return one double per text by applying ``score_fn`` to slices of bounded size."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in slices(texts):
            scores[row_slice] = score_fn(texts[row_slice])
        return pa.array(scores)

    return score_texts(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(text, lit("")))


def fits_broadcast(keys_df: DataFrame) -> bool:
    """Check by row count whether a materialized key table is small enough to broadcast."""
    return keys_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized key table if its row count is small enough.

    This avoids shuffling text. Larger tables fall back to a shuffle join with the same results.
    """
    return broadcast(keys_df) if fits_broadcast(keys_df) else keys_df


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, coalescing its partitions based on the row count.

    Caching also gives the checkpoint accurate size statistics. Otherwise it inherits an estimate
    that every join multiplies, until iterative jobs spend their time planning with huge numbers.
    """
    # Materialize first, because AQE does not rebalance the final stage of a cached plan.
    with cached(materialize(df)) as cached_df:
        return materialize(cached_df.coalesce(1 + cached_df.count() // ROWS_PER_TASK))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table whose join keys may be skewed.

    AQE splits a skewed key across tasks only if both sides of the join come directly from a
    shuffle. Wrapping the keys in a no-op expression ensures this by reshuffling the small result.
    """
    wrapped_keys = {key: when(col("_rows") > 0, col(key)) for key in keys}
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated = df.groupBy(*keys).agg(count("*").alias("_rows"), *agg_exprs)
    return aggregated.withColumns(wrapped_keys).drop("_rows")


def sum_over_partitions(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialized array and sum the arrays.

    Arrays are summed in chunks by a two-level tree aggregation, so the driver only gets the total.
    """
    split_points = range(PIECE_CELLS, int(np.prod(shape)), PIECE_CELLS)
    schema = "piece long, cells binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sum, batch)
        for chunk_id, chunk in enumerate(np.split(partial_sum.ravel(), split_points)):
            if chunk.any():
                yield pa.record_batch({"piece": [chunk_id], "cells": [chunk.tobytes()]})

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        chunk_sum = sum(np.frombuffer(chunk.as_buffer()) for chunk in chunks["cells"])
        return pa.table({"piece": chunks["piece"][:1], "cells": [chunk_sum.tobytes()]})

    chunk_sums = (
        df.mapInArrow(sum_partition, schema)
        .withColumn("team", floor(spark_partition_id() / TASKS_PER_SUBTOTAL))
        .groupBy("piece", "team")
        .applyInArrow(sum_chunks, schema)
        .groupBy("piece")
        .applyInArrow(sum_chunks, schema)
    )
    total = np.zeros(shape)
    chunk_views = np.split(total.reshape(-1), split_points)
    for chunk_id, chunk_bytes in chunk_sums.collect():
        chunk_views[chunk_id][:] = np.frombuffer(chunk_bytes)
    return total
