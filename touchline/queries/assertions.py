"""Queries as assertions. A rule may reference any query over the two raw tables; each result row is one failure."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.quality.assertions import Assertion
from touchline.quality.rules import TABLES_BY_LAYER
from touchline.queries import history, marts, models, profiles, reports
from touchline.sources.scratch import create_scratch_dir, store
from touchline.sources.tables import Tables

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def query_assertions(data_dir: str | None = None) -> dict[str, Assertion]:
    """Return the queries as assertions, keyed by name.

    Pass ``data_dir`` if the checked tables are stored there. Otherwise, queries run on a scratch copy of the raw tables.
    """
    modules = (marts, profiles, reports, models, *([history] if data_dir else []))
    return {
        name: partial(_run, query, data_dir)
        for name, query in discover_queries(*modules).items()
    }


def _run(query: Query, data_dir: str | None, tables: Tables) -> DataFrame:
    spark = tables["raw_leads"].sparkSession
    if data_dir is None:
        data_dir = create_scratch_dir(spark)
        for name in TABLES_BY_LAYER["raw"]:
            store(tables[name], f"{data_dir}/{name}.parquet")
    return query(spark, data_dir)
