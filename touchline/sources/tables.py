"""Helpers for Parquet input tables and the small control tables that configure jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.schemas import TABLE_SCHEMAS

Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_control_table(spark, [], schema)
    )


def collect_control_rows(
    df: DataFrame, description: str, bound: int = 100_000
) -> list[Row]:
    """Collect a control table, such as a job's rules or delivery schedule, to the driver.

    More than ``bound`` rows indicates a data table passed by mistake, so this raises instead of truncating.
    """
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} {description}")
    return rows


def create_control_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. It has a known size and can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
