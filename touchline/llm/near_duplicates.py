"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature for each text. Texts with identical shingle sets are deduplicated to one
   representative for the remaining steps.
2. Assign representatives to buckets with LSH banding. Boilerplate fills some buckets with unrelated texts, so members
   of oversized buckets are re-bucketed by their rarest shingles (prefix filtering), which loses no similar pair.
   Bucket members whose full signatures match within tolerance of the threshold form a *candidate group*.
3. Recompute shingles for candidates only, and verify matches against the full sets. A text belongs to at most one
   candidate group, so its set is not shuffled once per band.
4. Merge the verified matches into connected components with union-find.

There are no false positives. With the default 48 bands of 5 rows, a pair exactly at the threshold is missed about
three times in a million, and more similar pairs far less often.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_and, col, count, min_by, struct
from xxhash import xxh3_128_digest

from touchline.llm.batches import sizes_to_offsets, iter_text_chunks
from touchline.llm.frames import broadcast_if_small, column, limit_arrow_batches
from touchline.llm.grouping import BLOCK_ROWS, components_of, link_within_groups
from touchline.llm.prefix_filter import prefix_filter_buckets
from touchline.llm.superminhash import shingle_sets, compute_signatures
from touchline.llm.tiles import binary_to_matrix
from touchline.operators.skew import skew_safe_join
from touchline.sources.scratch import materialize

# A pair is still verified if its estimated similarity is up to this many standard deviations below the threshold.
_TOLERANCE_SIGMAS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingling and LSH parameters for near-duplicate detection."""

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    seed: int = 0
    # Maximum rows per comparison block. Affects the execution plan, never the result.
    block_rows: int = BLOCK_ROWS

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.block_rows) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the sizes positive, got {self}"
            )

    def match_signatures(
        self, payloads: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        slots = binary_to_matrix(payloads, np.uint8)
        expected_matches = slots.shape[1] * self.threshold
        min_matches = expected_matches - _TOLERANCE_SIGMAS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda row, candidates: (slots[candidates] == slots[row]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    def match_sets(
        self, payloads: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an exact Jaccard matcher, using a bitset per set over the shingles that occur in multiple sets."""
        sizes = np.array([len(payload) // 8 for payload in payloads])
        shingles = np.frombuffer(b"".join(payloads), np.uint64)
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingle_ids]
        bit_idx = np.cumsum(counts > 1)[shingle_ids[is_shared]].astype(np.uint64)
        bitsets = np.zeros(
            (len(sizes), int(bit_idx.max(initial=0)) // 64 + 1), np.uint64
        )
        word_idx = np.repeat(np.arange(len(sizes)) * bitsets.shape[1], sizes)[
            is_shared
        ] + (bit_idx >> 6).astype(np.int64)
        np.add.at(bitsets.reshape(-1), word_idx, np.uint64(1) << (bit_idx & 63))

        def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            return (
                intersection / (sizes[candidates] + sizes[row] - intersection)
                >= self.threshold
            )

        return is_match


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Rows with null text, no words or a null id match nothing and are kept. Duplicate rows get identical results.
    Ids must be integers; different texts with the same id are not distinguished, so their groups may merge. Texts
    are never truncated. Other columns are ignored, and empty input yields empty output.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        column(key_col).cast("bigint").alias("node"), column(text_col).alias("text")
    )
    sketches = materialize(
        texts.select("node", _sketch(col("text"), config).alias("x")).select(
            "node", "x.*"
        )
    )

    eligible = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    by_digest = eligible.groupBy("digest").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    exact_dups = skew_safe_join(
        eligible, by_digest.filter("root < last"), ["digest"], "inner"
    ).filter("node != root")
    exact_dups = materialize(exact_dups.select("node", "root"))

    deduped = eligible.join(broadcast_if_small(exact_dups), "node", "anti").select(
        "node", "payload"
    )
    candidates = _find_candidate_groups(
        _find_shared_buckets(deduped, texts, config).join(deduped, "node"), config
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "node")
    members = materialize(
        candidate_texts.select(
            "group", "node", _shingles(col("text"), config).alias("payload")
        )
    )
    edges = link_within_groups(
        members.filter("length(payload) > 0"), config.match_sets, config.block_rows
    )

    labeled = sketches.join(
        broadcast_if_small(components_of(edges.drop("group").union(exact_dups))),
        "node",
        "left",
    )
    return labeled.selectExpr(
        "node doc_id",
        "n_shingles",
        "coalesce(root, node) component_id",
        "root IS NULL kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, with all its columns.

    Rows that share an id are deduplicated to one. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(documents, config, key_col, text_col).filter(
        "doc_id IS NOT NULL"
    )
    by_id = groups.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(by_id.filter("NOT kept OR rows > 1"))

    rows = documents.select(
        column(key_col).cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    unique_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti")
    duplicate_rows = rows.join(
        broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "semi"
    )
    deduped_rows = duplicate_rows.groupBy("doc_id").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unique_rows.union(deduped_rows).select("row.*")


def _find_shared_buckets(
    signatures: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return bucket memberships as (``group``, ``node``). Most buckets are singletons, which are omitted."""
    bands = range(config.bands)
    width = config.band_rows
    band_keys = ", ".join(
        f"xxhash64({band}, substr(payload, {band * width + 1}, {width}))"
        for band in bands
    )
    banded = signatures.selectExpr(f"explode(array({band_keys})) AS group", "node")
    shared_buckets = materialize(banded.groupBy("group").count().filter("count > 1"))
    members = materialize(banded.join(shared_buckets, "group"))

    is_oversized = col("count") > config.block_rows
    small_buckets = members.filter(~is_oversized).select("group", "node")
    if shared_buckets.filter(is_oversized).isEmpty():
        return small_buckets
    to_rebucket = texts.join(
        broadcast_if_small(
            materialize(members.filter(is_oversized).select("node").distinct())
        ),
        "node",
    )
    sets = materialize(
        to_rebucket.select(
            "node", _shingle_arrays(col("text"), config).alias("elements")
        )
    )
    return small_buckets.union(prefix_filter_buckets(sets, config.threshold))


def _find_candidate_groups(buckets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign a candidate ``group`` to each ``node`` whose signature is similar to another in one of its buckets."""
    roots = components_of(
        link_within_groups(
            materialize(buckets), config.match_signatures, config.block_rows
        )
    )
    return materialize(
        roots.union(roots.selectExpr("root AS node", "root").distinct()).toDF(
            "node", "group"
        )
    )


def _sketch(text: Column, config: SimilarityConfig) -> Column:
    """Return the shingle set's size, its 128-bit ``digest``, and the low byte of each signature slot as ``payload``."""

    @arrow_udf("n_shingles bigint, digest binary, payload binary")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in iter_text_chunks(texts):
            sets = shingle_sets(chunk, config.shingle_words)
            slots = compute_signatures(
                sets, config.bands * config.band_rows, config.seed
            ).astype(np.uint8)
            rows += zip(
                map(len, sets),
                map(xxh3_128_digest, sets),
                map(bytes, slots),
                strict=True,
            )
        return pa.array(
            rows,
            pa.struct(
                {
                    "n_shingles": pa.int64(),
                    "digest": pa.binary(),
                    "payload": pa.binary(),
                }
            ),
        )

    return compute_sketches(text)


def _shingles(text: Column, config: SimilarityConfig) -> Column:
    @arrow_udf("binary")
    def compute_shingle_bytes(texts: pa.Array) -> pa.Array:
        chunks = (
            shingle_sets(chunk, config.shingle_words)
            for chunk in iter_text_chunks(texts)
        )
        return pa.array(
            [hashes.tobytes() for sets in chunks for hashes in sets], pa.binary()
        )

    return compute_shingle_bytes(text)


def _shingle_arrays(text: Column, config: SimilarityConfig) -> Column:
    @arrow_udf("array<bigint>")
    def compute_shingle_arrays(texts: pa.Array) -> pa.Array:
        chunks = (
            shingle_sets(chunk, config.shingle_words)
            for chunk in iter_text_chunks(texts)
        )
        sets = [hashes.view(np.int64) for sets in chunks for hashes in sets]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, sets))).astype(np.int32),
            np.concatenate(sets),
        )

    return compute_shingle_arrays(text)
