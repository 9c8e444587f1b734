"""Mix the sources of a corpus according to target weights, with a cap on how often each is repeated.

Capped water-filling assigns each source a target size. A source contributes all its documents once per full epoch,
and the remaining fraction is sampled in seeded hash order. This needs no sort: the plan stores one cutoff per
source, and each document's hash (``draw``) is compared against it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from touchline.llm.frames import column, with_position
from touchline.operators.skew import skew_safe_join
from touchline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The sampling hash has three 12-bit digits. Radix selection finds a cutoff from 4,096 sums per source per digit.
_DIGITS, _DIGIT_BITS = 3, 12


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` lists each ``source`` with ``source_size``, ``target``, ``epochs``, ``cutoff``."""

    sources: DataFrame
    _documents: DataFrame
    _sizes: DataFrame

    def repetitions(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies``, ``source``.
        """
        planned = self._with_copies(self._sizes)
        return planned.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size taken",
            "copies",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row with its original columns, repeated once per planned copy."""
        planned = self._with_copies(self._documents)
        return planned.select(inline(array_repeat("row", col("copies").cast("int"))))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return skew_safe_join(df, self.sources, ["source"]).withColumn(
            "copies", expr("epochs + if(draw < cutoff, 1, 0)")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_epochs: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Allocate ``total_epochs`` times the corpus word count across sources by ``weights`` (``source``, ``weight``).

    No document is sampled more than ``max_epochs`` times, and a source's shortfall is redistributed to the others by
    weight. If all sources are exhausted, the mix is smaller than requested. Each source ends up within half a
    document of its target.

    Null is treated as a regular source, and sources without a positive weight are excluded. Null or empty text has
    zero words. Duplicate rows are all counted, and rows with the same source and key, including a null key, get the
    same number of copies. Other columns pass through regardless of name, and empty input yields an empty mix.
    """
    if total_epochs < 0 or max_epochs < 0:
        raise ValueError("epochs must not be negative")
    sampling_hash = shiftrightunsigned(
        xxhash64(lit(seed), column(key_col)), 64 - _DIGITS * _DIGIT_BITS
    )
    sampling_cols = column(source_col).alias("source"), sampling_hash.alias("draw")
    sizes = materialize(
        documents.select(
            column(key_col).alias("doc_id"),
            word_count(column(text_col)).alias("size"),
            *sampling_cols,
        )
    )

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_stats = materialize(
        skew_safe_join(totals, positive_weights, ["source"]).withColumn(
            "cap", col("source_size") * max_epochs
        )
    )
    targets = allocate_capped_targets(source_stats, total_epochs).selectExpr(
        "source",
        "source_size",
        "target",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )
    cutoffs = _compute_sampling_cutoffs(
        sizes, targets.selectExpr("source", "target - epochs * source_size AS wanted")
    )
    sources = materialize(skew_safe_join(targets, cutoffs, ["source"]))
    return MixPlan(
        sources, documents.select(struct("*").alias("row"), *sampling_cols), sizes
    )


def cycled_weights(
    documents: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        documents.select(column(source_col).alias("source")).distinct()
    )
    weight = lit([float(value) for value in cycle])[col("position") % len(cycle)]
    return with_position(sources, asc_nulls_last("source")).select(
        "source", weight.alias("weight")
    )


def word_count(text: Column) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("bigint")


def allocate_capped_targets(source_stats: DataFrame, total_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size``, ``weight`` and ``cap``.

    Each iteration clamps allocations that exceed their cap and redistributes the remaining budget, until no more
    sources are capped.
    """
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > col("cap")
        num_capped, remaining_budget, uncapped_weight = source_stats.agg(
            count_if(is_capped),
            F.sum("source_size") * float(total_epochs)
            - F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = when(
                col("weight").isNotNull(), least(allocation, col("cap"))
            ).otherwise(0.0)
            return source_stats.withColumn("target", target)
        allocation = col("weight") * remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's ``cutoff`` so that documents with a lower ``draw`` total closest to ``wanted`` words."""
    search_state = remainders.filter("wanted > 0").withColumn("prefix", lit(0))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("words")
    for shift in range((_DIGITS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS):
        search_state = (
            skew_safe_join(sizes, search_state, ["source"], "inner")
            .filter(shiftright("draw", shift + _DIGIT_BITS) == col("prefix"))
            .groupBy("source", shiftright("draw", shift).alias("prefix"))
            .agg(F.sum("size").alias("words"), F.max("wanted").alias("wanted"))
            .withColumn("wanted", col("wanted") - preceding_words)
            .filter("wanted >= 0 AND wanted < words")
            .transform(materialize)
        )
    return search_state.selectExpr(
        "source", "prefix + if(2 * wanted >= words, 1, 0) AS cutoff"
    )
