"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from touchline.session import is_local
from touchline.sources.files import HadoopFileSystem

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def create_job_output_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique default output directory for a job. It is deleted when the application exits."""
    return f"{_create_session_dir(spark, get_shared_scratch_root(spark))}/{job_name}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Return a unique directory for intermediate tables, deleted when its ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or _create_session_dir(spark, get_shared_scratch_root(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's intermediate tables on exit so they do not accumulate in long-running jobs.

    Any data needed after the context exits must be written elsewhere.
    """
    session_dir = _create_session_dir(spark, get_shared_scratch_root(spark))
    with HadoopFileSystem(spark, session_dir).temporary_folder(
        session_dir
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def store(table: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to a new Parquet directory and read it back. Uses zstd unless a codec is configured."""
    codec = (
        table.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    table.write.parquet(path, partitionBy=partition_by, compression=codec)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a table to scratch storage to avoid recomputation or truncate lineage in a loop.

    Unlike a cache, the written table survives executor loss, and each reader scans only the
    columns it needs.
    """
    return store(table, create_scratch_dir(table.sparkSession), partition_by)


@functools.lru_cache(maxsize=16)
def _create_session_dir(spark: SparkSession, root: str) -> str:
    return HadoopFileSystem(spark, root).make_session_folder(root, "touchline-scratch")
