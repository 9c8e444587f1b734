"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.sources.tables import create_control_table

VOCABULARY = (
    "the of and to in is was for with that this from river stone market garden letter window travel simple yellow "
    "morning evening little station teacher picture country mountain weather kitchen history library science "
    "people between another without several together usually listen answer follow remember believe happen good book"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_control_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns that collide with the operators' internal column names, plus one with a dot in its name."""
    default_names = ("row", "node", "root", "group", "block", "count", "a.b")
    return df.select(
        "*", *(lit("extra").alias(name) for name in (*default_names, *extra_names))
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots, edges = {node: node for node in nodes}, list(edges)
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
