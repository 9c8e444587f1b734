"""A recovery drill for the daily pipeline: interrupt it just before publishing, then resume from persisted state."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from touchline.plans.daily import DailyBuild
from touchline.quality.report import row_counts
from touchline.sources.landing import Delivery

log = logging.getLogger(__name__)


def run_restart_drill(
    build_factory: Callable[[], DailyBuild],
    deliveries: Sequence[Delivery],
    interrupt_at: int = 2,
) -> DailyBuild:
    """Run all deliveries in three jobs that share only storage, and return the last job.

    The first job stops between the history update and publication of the ``interrupt_at``-th run that passes
    its checks. The second resumes and finishes. The third must be a no-op.
    """
    interrupted = _run_until_stop(build_factory(), deliveries, interrupt_at)

    resumed_build = build_factory()
    if interrupted and resumed_build.warehouse.releases.latest():
        counts = dict(row_counts(resumed_build.warehouse.marts()).collect())
        log.info(
            "while delivery %s is stopped, readers still get the earlier marts: %s",
            interrupted.delivery_id,
            counts,
        )
    resumed_build.catch_up(deliveries)

    repeated_build = build_factory()
    repeated_build.catch_up(deliveries)
    return repeated_build


def _run_until_stop(
    build: DailyBuild, deliveries: Sequence[Delivery], interrupt_at: int
) -> Delivery | None:
    passed_count = 0
    for delivery, outcome in list(build.prepare_backlog(deliveries)):
        passed_count += outcome.stopped_at is None
        build.run(delivery, hold=passed_count == interrupt_at)
        if passed_count == interrupt_at:
            return delivery
    return None
