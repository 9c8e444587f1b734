"""Helpers for running independent job steps concurrently and retrying failed steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from time import sleep
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.scratch import store

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retries a failed step with exponential backoff."""

    retries: int = 2
    wait_seconds: float = 300

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        for attempt in range(self.retries):
            try:
                return step()
            except Exception as error:
                backoff_seconds = self.wait_seconds * 2**attempt
                log.warning(
                    "%s failed, trying again in %s s: %s", name, backoff_seconds, error
                )
                sleep(backoff_seconds)
        return step()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], width: int = 8
) -> Iterator[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization. Yield results in input order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        for future in futures:
            yield future.result()


def store_all(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently to ``<folder>/<name>``. Return the written tables by name."""

    def build_and_store(name: str) -> DataFrame:
        return store(tables[name](), f"{folder}/{name}")

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, (partial(build_and_store, name) for name in tables)
            ),
            strict=True,
        )
    )
