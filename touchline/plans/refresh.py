"""Full refresh: register the staged tables as views, and rebuild and replace the four marts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchline.operators.cohorts import monthly_cohort_kpis
from touchline.operators.customers import customer_lifecycle
from touchline.operators.journeys import customer_journeys
from touchline.operators.linking import with_attributed_vertical
from touchline.plans.layers import Layers
from touchline.plans.steps import store_all
from touchline.plans.warehouse import Warehouse
from touchline.quality.assertions import Assertion
from touchline.quality.report import quality_report
from touchline.quality.rules import TABLES_BY_LAYER, Rule
from touchline.sources.scratch import store


class LazyTables(Mapping[str, DataFrame]):
    """Mapping of all tables that rules can reference. Each layer is built on first access to one of its tables.

    If ``folder_factory`` is given, the marts are written to the folder it returns, exposed as ``marts_folder``.
    Otherwise, only the lead mart is materialized and the other marts are computed on read.
    """

    def __init__(
        self, layers: Layers, folder_factory: Callable[[], str] | None = None
    ) -> None:
        self.marts_folder: str | None = None
        self._layers = layers
        self._new_folder = folder_factory

    def __getitem__(self, name: str) -> DataFrame:
        if name in TABLES_BY_LAYER["marts"]:
            return self._marts[name]()
        return (
            self._staged if name in TABLES_BY_LAYER["staging"] else self._layers
        ).source_tables[name]

    def __iter__(self) -> Iterator[str]:
        return chain.from_iterable(TABLES_BY_LAYER.values())

    def __len__(self) -> int:
        return sum(map(len, TABLES_BY_LAYER.values()))

    @cached_property
    def _staged(self) -> Layers:
        return self._layers.for_many_readers()

    @cached_property
    def _marts(self) -> dict[str, Callable[[], DataFrame]]:
        if self._new_folder is None:
            mart = self._staged.stored_mart
            builders = {
                name: cache(build)
                for name, build in aggregate_mart_builders(self._staged, mart).items()
            }
            return {"lead_attribution": lambda: mart, **builders}
        self.marts_folder = self._new_folder()
        marts = write_marts(self._staged, self.marts_folder)
        return {name: partial(marts.get, name) for name in marts}


def aggregate_mart_builders(
    layers: Layers, mart: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the three marts that aggregate a materialized lead mart."""
    cutoff = lit(mart.agg(F.max("signed_date")).first()[0]).cast("date")
    contracts = with_attributed_vertical(layers.contracts, mart)
    return {
        "monthly_cohort_kpis": partial(
            monthly_cohort_kpis, mart, layers.window_days, cutoff
        ),
        "customer_journeys": partial(
            customer_journeys, mart, layers.window_days, cutoff, layers.shorthand
        ),
        "customer_lifecycle": partial(
            customer_lifecycle, mart, contracts, shorthand=layers.shorthand
        ),
    }


def write_marts(layers: Layers, folder: str) -> dict[str, DataFrame]:
    """Write the lead mart and then the three aggregate marts to a new folder. Return the written tables by name."""
    mart = store(layers.whole_mart, f"{folder}/lead_attribution")
    return {
        "lead_attribution": mart,
        **store_all(mart.sparkSession, aggregate_mart_builders(layers, mart), folder),
    }


def refresh_marts(
    layers: Layers, warehouse: Warehouse, keep_raw: bool = False
) -> dict[str, DataFrame]:
    """Rebuild and publish the marts without validation, and register the staged tables as temp views.

    ``keep_raw`` also writes the raw tables, so that later sessions can query staging. Returns all tables by
    name, with the marts read from the published release.
    """
    tables = layers.source_tables
    draft_dir = warehouse.releases.draft()
    for name in TABLES_BY_LAYER["staging"]:
        tables[name].createOrReplaceTempView(name)
    raw_folders = {
        name: f"{draft_dir}/{name}" for name in TABLES_BY_LAYER["raw"] if keep_raw
    }
    for name, folder in raw_folders.items():
        store(tables[name], folder)
    write_marts(layers, draft_dir)
    return {
        **tables,
        **warehouse.marts(warehouse.publish(draft_dir, raw_folders, layers.settings)),
    }


def publish_if_valid(
    layers: Layers,
    rules: Sequence[Rule],
    warehouse: Warehouse,
    custom_assertions: Mapping[str, Assertion] | None = None,
) -> tuple[bool, DataFrame]:
    """Rebuild the marts, evaluate all rules, and publish if there are no errors. Warnings do not block publishing.

    Returns whether the marts were published, and the quality report, which is written alongside them either way.
    """
    layers = layers.for_many_readers()
    draft_dir = warehouse.releases.draft()
    tables = {**layers.source_tables, **write_marts(layers, draft_dir)}
    report = store(
        quality_report(tables, rules, layers.window_days, custom_assertions),
        f"{draft_dir}/quality_report",
    )
    is_valid = report.filter("verdict = 'error'").isEmpty()
    if is_valid:
        warehouse.publish(draft_dir, settings=layers.settings)
    return is_valid, report
