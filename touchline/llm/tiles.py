"""Pairwise comparison of a group's rows in bounded tiles, so that no task has to hold a whole group.

A group is partitioned into blocks, and a *tile* is a pair of blocks. Tasks process one tile at a time as numpy
arrays, and emit only the matches rather than every candidate pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from touchline.operators.skew import repartition_for_fan_out

Tile = dict[str, np.ndarray]

_ROWS_PER_BATCH = 20_000


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Add ``block`` and copy rows to the tiles (``low``, ``high``) pairing it with the first ``num_partners`` blocks."""
    with_block = df.filter(num_partners > 0).withColumn("block", block.cast("int"))
    return (
        with_block.withColumn(
            "partner", explode(sequence(lit(0), num_partners.cast("int") - 1))
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    search_fn: Callable[[Tile], np.ndarray],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``search_fn`` to each ``keys`` group. It must return an integer matrix with columns ``output_cols``.

    Most tiles have only two or three rows, so they are sliced from sorted batches. ``applyInArrow`` would open a
    separate stream for each one.
    """

    def to_record_batch(results: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.concatenate(results).astype(np.int64).T), names=list(output_cols)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, num_rows = [], 0
        for result in filter(len, map(search_fn, _iter_tiles(batches, keys))):
            results.append(result)
            num_rows += len(result)
            if num_rows >= _ROWS_PER_BATCH:
                yield to_record_batch(results)
                results, num_rows = [], 0
        if results:
            yield to_record_batch(results)

    schema = ", ".join(f"{name} bigint" for name in output_cols)
    return (
        repartition_for_fan_out(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def binary_to_matrix(values: np.ndarray, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into the rows of a matrix."""
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tile]:
    pending: Tile = {}
    for batch in batches:
        cols = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if pending:
            cols = {
                name: np.concatenate([pending[name], values])
                for name, values in cols.items()
            }
        starts = [
            0,
            *(
                np.flatnonzero(
                    np.any([cols[key][1:] != cols[key][:-1] for key in keys], axis=0)
                )
                + 1
            ).tolist(),
        ]
        for start, stop in pairwise(starts):
            yield {name: values[start:stop] for name, values in cols.items()}
        pending = {name: values[starts[-1] :] for name, values in cols.items()}
    if pending:
        yield pending
