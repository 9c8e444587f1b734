"""Prefix filtering: exact candidate buckets for many heavily overlapping sets, such as texts with the same footer.

Two similar sets share so many elements that the rarest shared element falls in the low-frequency prefix of both. It
is therefore enough to bucket sets by their rare elements, and shared boilerplate generates no candidates. The two
bounds are from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, size

from touchline.llm.frames import broadcast_if_small
from touchline.operators.skew import skew_safe_semi_join
from touchline.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


def prefix_filter_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (``group``, ``node``) rows where any two sets with Jaccard similarity >= ``threshold`` share a group.

    ``sets`` is a materialized table of each ``node`` and its distinct integer ``elements``. A group's id is the
    smallest node containing an element, so the many elements shared by near duplicates collapse into one group.
    Duplicate nodes may add rows but never drop any. Empty sets belong to no group.
    """
    exploded = sets.select(
        "node", size("elements").alias("size"), explode("elements").alias("element")
    )
    frequencies = exploded.groupBy("element").agg(
        count("*").alias("holders"), F.min("node").alias("group")
    )
    shared = exploded.join(
        broadcast_if_small(materialize(frequencies.filter("holders > 1"))), "element"
    )

    # Upper bound on a set's overlap with another, given that their rarest shared element is in this group.
    frequency_window = Window.partitionBy("node", "size").orderBy(
        desc("holders"), "group"
    )
    overlap = F.sum("count").over(frequency_window) / col("size") + _ROUNDING_TOLERANCE
    ranked = (
        shared.groupBy("node", "size", "holders", "group")
        .count()
        .withColumn("overlap", overlap)
    )
    candidates = ranked.filter(col("overlap") >= threshold).groupBy(
        "node", "size", "group"
    )
    members = materialize(candidates.agg(F.max("overlap").alias("overlap")))

    # The smaller set of a similar pair meets a tighter bound. Groups with no such set contain no similar pairs.
    smaller_sets = members.filter(col("overlap") >= 2 * threshold / (1 + threshold))
    return skew_safe_semi_join(members.select("group", "node"), smaller_sets, ["group"])
