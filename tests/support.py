"""Test helpers for building small DataFrames and comparing results against reference SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from touchline.operators.skew import HOT_KEY_ROWS_CONF
from touchline.plans.layers import Layers
from touchline.queries.sql import build_statement
from touchline.schemas import RAW_CONVERSIONS_SCHEMA, RAW_LEADS_SCHEMA, TABLE_SCHEMAS
from touchline.settings import DEFAULTS, Settings
from touchline.sources.files import HadoopFileSystem
from touchline.sources.tables import create_control_table

DEFAULT_LOAD_TIME = datetime(2024, 12, 1, 5)

# Forces the hot-key and non-broadcast join code paths, even on tiny inputs.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_CONF: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def make_lead(
    lead_id,
    email="a@x.example",
    day="2024-05-01",
    vertical="auto",
    source="google",
    region="Wien",
    at=DEFAULT_LOAD_TIME,
):
    return _to_optional_str(lead_id), email, vertical, source, day, region, at


def make_contract(
    conversion_id,
    lead_id,
    email="a@x.example",
    day="2024-05-31",
    premium="100",
    status="active",
    at=DEFAULT_LOAD_TIME,
):
    return (
        _to_optional_str(conversion_id),
        _to_optional_str(lead_id),
        email,
        premium,
        day,
        status,
        at,
    )


def build_layers(
    spark: SparkSession,
    leads: Sequence,
    contracts: Sequence = (),
    settings: Settings = DEFAULTS,
) -> Layers:
    return Layers(
        create_control_table(spark, leads, RAW_LEADS_SCHEMA),
        create_control_table(spark, contracts, RAW_CONVERSIONS_SCHEMA),
        settings,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types, strict=True)
        ]
        assert_same_rows(df.collect(), expected.fetchall())


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, name: str) -> list[tuple]:
    """Run the named reference SQL query and return its rows."""
    return connection.sql(build_statement(name)).fetchall()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def interrupted_at_commit(marker: str) -> Iterator[None]:
    """Fail every version commit whose marker path contains ``marker``, after its data has been written."""
    original_create_text = HadoopFileSystem.create_text

    def create_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if marker in path:
            raise SimulatedCrash(path)
        original_create_text(fs, path, text)

    with patch.object(HadoopFileSystem, "create_text", create_or_fail):
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write, since a materialized result's plan shows only a scan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows output by its scans."""
    return sum_stage_metric(spark, "inputRecords", action)


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and sum ``metric`` across all of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    return sum(
        getattr(store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_optional_str(value: object) -> str | None:
    return None if value is None else str(value)


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right
