"""Exact top-k maximum inner product search, with candidates bucketed by norm.

The method is from Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(SIGMOD 2015). Query blocks are paired with candidate blocks, so neither side is broadcast or held fully in memory.
Within a block, buckets are scanned by descending norm. A query's current k-th best score, divided by its own norm and
the bucket's maximum norm, is its *local threshold*: the minimum cosine a candidate in the bucket needs to enter the
top k. Above 1 the bucket is skipped. If the threshold exceeds what the query could reach without its few largest
coordinates, candidates are pruned on those coordinates; otherwise only by norm. The rest are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from touchline.llm.frames import column, is_finite_vector
from touchline.llm.tiles import Tile, map_tiles

BLOCK_ROWS = 8192

# A bucket ends where norms fall below this fraction of its maximum norm, subject to these size limits.
_LENGTH_RATIO = 0.9
_LEAST_BUCKET_ROWS, _MOST_BUCKET_ROWS = 32, 256
# Fraction of a query's coordinates, largest magnitude first, used for pruning.
_FOCUS_SHARE = 0.125
# Queries scan the buckets in batches to bound the size of intermediate arrays.
_QUERY_BATCH_ROWS = 256
# Bounds are widened by this fraction of the product of the two norms to allow for rounding error.
_BOUND_TOLERANCE = 1e-9

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. A vector with a null or non-finite component becomes null."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding itself: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Vectors hold integers, and a score is their exact inner product, saturated to 64 bits. Ties go to the smaller
    id. Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate rows
    count once, and an id with several vectors uses its best score. Other columns are ignored. A query returns fewer
    than ``k`` rows, possibly none, if there are not enough candidates.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    num_blocks = {
        "asked": queries.count() // block_rows + 1,
        "offered": candidates.count() // block_rows + 1,
    }

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        vectors = df.select(
            column(id_col).cast("bigint"), column(vector_col).cast("array<bigint>")
        ).toDF("id", "vector")
        return vectors.filter(
            "id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
        ).select(
            "*",
            lit(side == "asked").alias("is_query"),
            pmod(xxhash64("id"), lit(num_blocks[side])).alias(side),
            explode(sequence(lit(0), lit(num_blocks[other_side] - 1))).alias(
                other_side
            ),
        )

    tiles = assign_tiles(queries, "asked", "offered").unionByName(
        assign_tiles(candidates, "offered", "asked")
    )
    matches = map_tiles(
        tiles,
        list(num_blocks),
        lambda tile: _search_cell(tile, k),
        ["query_id", "vec_id", "score"],
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class Vectors:
    """Integer vectors with their ids, plus floating-point copies and norms for computing bounds."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self.ids = ids
        self.exact = matrix
        self.rounded = matrix.astype(np.float64)
        self.lengths = np.linalg.norm(self.rounded, axis=1)

    def buckets(self) -> Iterator[Vectors]:
        """Yield buckets of vectors with similar norms, in descending order of norm."""
        order = np.lexsort((self.ids, -self.lengths))
        while len(order):
            norms = self.lengths[order[:_MOST_BUCKET_ROWS]]
            size = max(
                np.count_nonzero(norms >= _LENGTH_RATIO * norms[0]), _LEAST_BUCKET_ROWS
            )
            yield Vectors(self.ids[order[:size]], self.exact[order[:size]])
            order = order[size:]


class TopKSearch:
    """Track the running top-k candidates for a batch of queries, and the number of inner products computed."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self.best = np.empty((0, 3), np.int64)
        self.products = 0
        self._queries, self._k = queries, k
        self._to_beat = np.full(len(queries.ids), -np.inf)

        by_magnitude = np.argsort(-np.abs(queries.rounded), axis=1)
        self._focus, residual_dims = np.split(
            by_magnitude, [math.ceil(_FOCUS_SHARE * by_magnitude.shape[1])], axis=1
        )
        self._rest = np.linalg.norm(
            np.take_along_axis(queries.rounded, residual_dims, axis=1), axis=1
        )

    def visit(self, bucket: Vectors) -> None:
        # Compare local thresholds as scores to avoid dividing by norms that may be zero.
        max_scores = self._queries.lengths * bucket.lengths[0]
        thresholds = self._to_beat - _BOUND_TOLERANCE * max_scores
        is_selective = thresholds > self._rest * bucket.lengths[0]
        if len(query_idx := np.flatnonzero((thresholds <= max_scores) & ~is_selective)):
            meets_norm_bound = (
                np.outer(self._queries.lengths[query_idx], bucket.lengths)
                >= thresholds[query_idx, None]
            )
            self._keep([self._verify(query_idx, bucket, meets_norm_bound.any(axis=0))])
        if len(query_idx := np.flatnonzero((thresholds <= max_scores) & is_selective)):
            is_candidate = (
                self._coordinate_bounds(query_idx, bucket)
                >= thresholds[query_idx, None]
            )
            self._keep(
                [
                    self._verify(query_idx[[i]], bucket, is_candidate[i])
                    for i in np.flatnonzero(is_candidate.any(axis=1))
                ]
            )

    def _coordinate_bounds(self, query_idx: np.ndarray, bucket: Vectors) -> np.ndarray:
        """Return score upper bounds: the inner product on each query's largest coordinates plus a bound on the rest."""
        partial = 0.0
        residual_sq = (1 + _BOUND_TOLERANCE) * bucket.lengths**2
        for dims in self._focus[query_idx].T:
            values = bucket.rounded.T[dims]
            partial = partial + self._queries.rounded[query_idx, dims, None] * values
            residual_sq = residual_sq - values**2
        return partial + self._rest[query_idx, None] * np.sqrt(residual_sq)

    def _verify(
        self, query_idx: np.ndarray, bucket: Vectors, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return (query, candidate, exact score) rows for pairs that reach the query's current k-th best score."""
        queries = self._queries
        if queries.lengths[query_idx].max() * bucket.lengths[0] < 2**52:
            # Every partial sum is an integer that is exactly representable as a double.
            scores = queries.rounded[query_idx] @ bucket.rounded[is_candidate].T
        else:
            exact_scores = (
                queries.exact[query_idx].astype(object)
                @ bucket.exact[is_candidate].astype(object).T
            )
            scores = exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(
                np.int64
            )
        self.products += scores.size
        row, col = np.nonzero(scores >= self._to_beat[query_idx, None])
        matches = np.column_stack(
            [
                queries.ids[query_idx[row]],
                bucket.ids[is_candidate][col],
                scores[row, col].astype(np.int64),
            ]
        )
        return matches[matches[:, 0] != matches[:, 1]]

    def _keep(self, matches: list[np.ndarray]) -> None:
        if not any(map(len, matches)):
            return
        self.best, rank = _top_k_per_query(
            np.concatenate([self.best, *matches]), self._k
        )
        # A score saturated at the int64 minimum ties with all lower scores, so it can't be used for pruning.
        kth_best = self.best[
            (rank == self._k - 1) & (self.best[:, 2] > _INT64_INFO.min)
        ]
        has_threshold = np.isin(self._queries.ids, kth_best[:, 0])
        self._to_beat[has_threshold] = kth_best[
            np.searchsorted(kth_best[:, 0], self._queries.ids[has_threshold]), 2
        ]


def _search_cell(tile: Tile, k: int) -> np.ndarray:
    matrix = np.zeros((len(tile["id"]), max(1, *map(len, tile["vector"]))), np.int64)
    for row, vector in zip(matrix, tile["vector"], strict=True):
        row[: len(vector)] = vector
    buckets = list(
        Vectors(tile["id"][~tile["is_query"]], matrix[~tile["is_query"]]).buckets()
    )

    matches = [np.empty((0, 3), np.int64)]
    query_idx = np.flatnonzero(tile["is_query"])
    for start in range(0, len(query_idx), _QUERY_BATCH_ROWS):
        batch_idx = query_idx[start : start + _QUERY_BATCH_ROWS]
        search = TopKSearch(Vectors(tile["id"][batch_idx], matrix[batch_idx]), k)
        for bucket in buckets:
            search.visit(bucket)
        matches.append(search.best)
    return _top_k_per_query(np.concatenate(matches), k)[0]


def _top_k_per_query(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Reduce (query, candidate, score) rows to each query's top ``k`` distinct candidates, sorted, with their ranks."""
    matches = matches[np.lexsort((~matches[:, 2], matches[:, 1], matches[:, 0]))]
    matches = np.delete(
        matches,
        np.flatnonzero((matches[1:, :2] == matches[:-1, :2]).all(axis=1)) + 1,
        axis=0,
    )
    matches = matches[np.lexsort((~matches[:, 2], matches[:, 0]))]
    rank = np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0])
    return matches[rank < k], rank[rank < k]
