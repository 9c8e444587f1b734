"""Profile exact duplicates, duplicate keys with conflicting values, and people with multiple records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from touchline.functions.numbers import ratio, total
from touchline.functions.text import email_domain, email_local_part
from touchline.operators.skew import skew_safe_join, find_rows_with_duplicate_keys


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting total rows, redundant exact duplicates, rows in duplicate groups and duplicate keys."""
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    key_counts = distinct_rows.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        expr("sum(copies - 1) AS surplus_rows"),
        expr("sum(copies) FILTER (WHERE copies > 1) AS rows_involved"),
    )
    return key_counts.agg(
        *(
            total(name).alias(name)
            for name in ("row_count", "surplus_rows", "rows_involved")
        ),
        count(when(col("row_count") > 1, col(key))).alias("repeated_keys"),
    )


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, with the key's row count in ``copies``."""
    return find_rows_with_duplicate_keys(df, key, "copies")


def duplicate_conflict_share(df: DataFrame, key: str) -> DataFrame:
    """Compute the share of duplicate keys with conflicting values in each column. Null counts as a value."""
    columns = [name for name in df.columns if name != key]
    conflict_flags = [
        expr(
            f"min(`{name}`) != max(`{name}`) OR count(`{name}`) BETWEEN 1 AND count(*) - 1 AS `{name}`"
        )
        for name in columns
    ]
    duplicate_keys = (
        df.groupBy(key)
        .agg(count(key).alias("_copies"), *conflict_flags)
        .filter("_copies > 1")
    )
    counts = duplicate_keys.agg(
        count("*").alias("repeated_keys"),
        *(count_if(name).alias(name) for name in columns),
    )
    by_column = counts.unpivot(
        "repeated_keys", columns, "column_name", "conflicting_keys"
    )
    share = ratio("conflicting_keys", "repeated_keys").alias("conflict_share")
    return by_column.select("column_name", "repeated_keys", "conflicting_keys", share)


def group_size_distribution(
    df: DataFrame, key: str, size_column: str, count_column: str
) -> DataFrame:
    """Count the non-null keys (``count_column``) for each group size (``size_column``)."""
    group_sizes = (
        df.groupBy(key).agg(count(key).alias(size_column)).filter(col(size_column) > 0)
    )
    return group_sizes.groupBy(size_column).agg(count("*").alias(count_column))


def leads_per_person_distribution(leads: DataFrame) -> DataFrame:
    """Count people by their number of merged leads."""
    return group_size_distribution(leads, "email", "n_leads", "people")


def multi_domain_leads(leads: DataFrame) -> DataFrame:
    """Return the merged leads whose email local part occurs with more than one domain."""
    with_local_part = leads.filter(col("email").contains("@")).select(
        "lead_id",
        "email",
        "vertical",
        "lead_date",
        email_local_part("email").alias("local_name"),
    )
    domain_counts = with_local_part.groupBy("local_name").agg(
        count_distinct(email_domain("email")).alias("domains")
    )
    return skew_safe_join(
        with_local_part, domain_counts.filter("domains > 1"), ["local_name"], "inner"
    )
