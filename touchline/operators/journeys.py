"""Customer journeys: the touchpoints of one contract, or a session of unconverted leads.

Leads are partitioned by *track*: their contract if converted, otherwise their person and product. Each track
is a sequence of *steps* that is sessionized into journeys. A step is normally one lead. To mitigate skew, hot
tracks are first pre-aggregated in parallel into one step per day and lead ID range.

These operators scan the mart more than once, so pass a materialized mart.
"""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.functions.dates import days_between, month_start
from touchline.operators.cohorts import data_cutoff, is_complete
from touchline.operators.sessions import sessionize
from touchline.operators.shorthand import NO_ENCODING, DictionaryEncoder
from touchline.operators.skew import MAX_SALT_BUCKETS, HotKeys, skew_safe_join
from touchline.settings import WINDOW_DAYS
from touchline.sources.tables import collect_control_rows

PATH_SEPARATOR = " > "

# ``track`` is a hash used for sorting and counting. It excludes the product to co-locate leads with the same email.
_TRACK_KEYS = ("track", "conversion_id", "person", "vertical", "loner")
_CONTRACT_COLUMNS = ("signed_date", "contract_status", "premium")
_STEP_KEYS = (*_TRACK_KEYS, "lead_date", "id_range")
_LEAD_COLUMNS = ("lead_id", "conversion_id", "email", "vertical", "source", "lead_date")
_POSITION_COLUMNS = (
    "journey_id",
    "touch_no",
    "pause",
    "previous_source",
    "ends_journey",
    "last_touch_date",
)


def customer_journeys(
    mart: DataFrame,
    window_days: int = WINDOW_DAYS,
    cutoff: Column | None = None,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Build the journey mart: one row per journey, with its full channel path, outcome and completion flag.

    Sessionization runs before aggregation, so each aggregation buffer holds only one journey. Only ``path`` grows
    with journey length, and Spark prunes that column when it is not selected.
    """
    regular_leads, hot_leads = _split_hot_tracks(mart)
    steps = _partition_steps_by_track(
        regular_leads,
        None if hot_leads is None else _preaggregate_steps(hot_leads).drop("id_range"),
        shorthand,
    )

    track_window = _track_window()
    numbered_steps = _with_sessions(steps, track_window, window_days).withColumn(
        "step", row_number().over(track_window)
    )
    journeys = numbered_steps.groupBy(*_TRACK_KEYS, "session").agg(
        min_by("lead_id", "step").alias("journey_id"),
        min_by("email", "step").alias("customer_email"),
        F.min("lead_date").alias("first_touch_date"),
        F.max("lead_date").alias("last_touch_date"),
        F.sum("touches").alias("touchpoints"),
        array_join(
            sort_array(collect_list(struct("step", "path")))["path"], PATH_SEPARATOR
        ).alias("path"),
        min_by("source", "step").alias("first_touch_source"),
        max_by("last_source", "step").alias("last_touch_source"),
        *(first(name).alias(name) for name in _CONTRACT_COLUMNS),
    )
    return journeys.select(
        "journey_id",
        "customer_email",
        "vertical",
        "first_touch_date",
        month_start("first_touch_date").alias("journey_month"),
        "last_touch_date",
        "touchpoints",
        "path",
        "first_touch_source",
        "last_touch_source",
        col("conversion_id").isNotNull().alias("is_converted"),
        "conversion_id",
        *_CONTRACT_COLUMNS,
        days_between("first_touch_date", "signed_date").alias("days_to_convert"),
        is_journey_complete(
            data_cutoff(mart) if cutoff is None else cutoff, window_days
        ).alias("is_complete"),
    )


def filter_touchpoints_by_journey(journeys: DataFrame, mart: DataFrame) -> DataFrame:
    """Filter the mart to a small set of journeys using predicate pushdown. The ``path`` column is not required."""
    predicate = lit(False)
    for journey in collect_control_rows(
        journeys.drop("path", "is_complete"), "journeys", bound=100
    ):
        matches_person_product = (col("email") == journey.customer_email) & (
            col("vertical") == journey.vertical
        )
        in_period = col("lead_date").between(
            journey.first_touch_date, journey.last_touch_date
        )
        in_journey = (
            col("is_converted")
            | (col("lead_id") == journey.journey_id)
            | (matches_person_product & in_period)
        )
        predicate |= col("conversion_id").eqNullSafe(journey.conversion_id) & in_journey
    return mart.filter(predicate)


def journey_touchpoints(mart: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return each mart row with its ``journey_id``, ``touch_no`` and days since the previous touch.

    Unconverted leads start a new journey after a gap of more than ``window_days``; converted leads are
    ignored when measuring that gap. An unconverted lead with no email or date forms its own journey.
    A journey is identified by ``journey_id`` (the ID of its first lead) together with ``conversion_id``.
    """
    days_since_previous = when(col("touch_no") > 1, col("pause")).alias(
        "days_since_previous"
    )
    return with_journey_positions(mart, window_days).select(
        *_LEAD_COLUMNS, "journey_id", "touch_no", days_since_previous
    )


def days_since_previous_touch(mart: DataFrame) -> DataFrame:
    """Compute ``pause``, the days between consecutive unconverted leads per person and product, across journeys."""
    positions = with_journey_positions(mart.filter("NOT is_converted"))
    return positions.select("lead_id", "email", "vertical", "lead_date", "pause")


def with_journey_positions(
    mart: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each mart row with its journey ID, touch number, and details of the previous touch and journey end."""
    regular_leads, hot_leads = _split_hot_tracks(mart)
    regular_positions = _with_step_positions(
        _partition_steps_by_track(regular_leads), window_days
    ).select(*_LEAD_COLUMNS, *_POSITION_COLUMNS)
    if hot_leads is None:
        return regular_positions

    steps = _with_step_positions(_preaggregate_steps(hot_leads), window_days).select(
        *_STEP_KEYS, "touches", *_POSITION_COLUMNS
    )
    step_window = Window.partitionBy(*_STEP_KEYS).orderBy("lead_id")
    rank_in_step = row_number().over(step_window)
    hot_positions = skew_safe_join(hot_leads, steps, _STEP_KEYS, "inner").withColumns(
        {
            "touch_no": col("touch_no") + rank_in_step - 1,
            "pause": when(rank_in_step == 1, col("pause")).otherwise(0),
            "previous_source": coalesce(
                lag("source").over(step_window), "previous_source"
            ),
            "ends_journey": col("ends_journey") & (rank_in_step == col("touches")),
        }
    )
    return regular_positions.union(
        hot_positions.select(*_LEAD_COLUMNS, *_POSITION_COLUMNS)
    )


def is_journey_complete(cutoff: Column, window_days: int) -> Column:
    """Check whether a journey has converted or its attribution window has closed."""
    return col("conversion_id").isNotNull() | is_complete(
        "last_touch_date", cutoff, window_days
    )


def _split_hot_tracks(mart: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return leads on regular tracks, and leads on hot tracks bucketed by ``id_range`` (None if there are none)."""
    singleton_key = expr(
        "if(conversion_id IS NULL AND (email IS NULL OR lead_date IS NULL), lead_id, NULL) AS loner"
    )
    keyed_leads = mart.select(
        *_LEAD_COLUMNS, *_CONTRACT_COLUMNS, singleton_key
    ).withColumns(_track_columns())
    hot_tracks = HotKeys.find("track", keyed_leads)
    if not hot_tracks:
        return keyed_leads, None

    leads_with_slices = hot_tracks.with_slices(keyed_leads, "track")
    regular_leads = leads_with_slices.filter("slices = 1").drop("slices")
    hot_leads = leads_with_slices.filter("slices > 1").drop("slices")
    num_buckets = min(sum(hot_tracks.slices.values()), MAX_SALT_BUCKETS)
    discretizer = QuantileDiscretizer(
        numBuckets=num_buckets,
        relativeError=0.25 / num_buckets,
        inputCol="lead_id",
        outputCol="id_range",
    )
    return regular_leads, discretizer.fit(
        hot_leads.sample(hot_tracks.sample_fraction, seed=0)
    ).transform(hot_leads)


def _track_columns() -> dict[str, Column]:
    person = expr("if(conversion_id IS NULL, email, NULL)")
    return {"person": person, "track": xxhash64("conversion_id", person, "loner")}


def _partition_steps_by_track(
    leads: DataFrame,
    preaggregated_steps: DataFrame | None = None,
    shorthand: DictionaryEncoder = NO_ENCODING,
) -> DataFrame:
    """Union one step per lead with any ``preaggregated_steps`` and repartition by track.

    Derived columns are populated after the shuffle to reduce its size.
    """
    step_defaults = {
        "touches": lit(1).cast("bigint"),
        "last_source": col("source"),
        "path": col("source"),
    }
    steps = leads.withColumns(dict.fromkeys(step_defaults, lit(None)))
    if preaggregated_steps is not None:
        steps = steps.unionByName(preaggregated_steps)
    shuffle_input = steps.select(
        "lead_id",
        "lead_date",
        "conversion_id",
        *_CONTRACT_COLUMNS,
        "vertical",
        "source",
        "loner",
        *step_defaults,
        "email",
    )
    track_columns = _track_columns()
    filled_columns = {
        name: when(col("touches").isNull(), value).otherwise(col(name))
        for name, value in step_defaults.items()
    }
    return shorthand.repartition(
        shuffle_input, track_columns["track"], "lead_date"
    ).withColumns(track_columns | filled_columns)


def _preaggregate_steps(leads: DataFrame) -> DataFrame:
    """Aggregate leads into one step per track, day and ID range, keeping the first lead's ID, email and source."""
    sources = sort_array(collect_list(struct("lead_id", "source")))["source"]
    return leads.groupBy(*_STEP_KEYS, *_CONTRACT_COLUMNS).agg(
        F.min("lead_id").alias("lead_id"),
        min_by("email", "lead_id").alias("email"),
        min_by("source", "lead_id").alias("source"),
        count("*").alias("touches"),
        max_by("source", "lead_id").alias("last_source"),
        array_join(sources, PATH_SEPARATOR).alias("path"),
    )


def _track_window() -> WindowSpec:
    return Window.partitionBy(*_TRACK_KEYS).orderBy(
        asc_nulls_last("lead_date"), "lead_id"
    )


def _with_sessions(
    steps: DataFrame, track_window: WindowSpec, window_days: int
) -> DataFrame:
    """Sessionize each track into journeys. A contract's track is never split."""
    max_gap_days = when(col("conversion_id").isNull(), window_days)
    return sessionize(steps, track_window, "lead_date", "lead_date", max_gap_days)


def _with_step_positions(steps: DataFrame, window_days: int) -> DataFrame:
    """Add the journey position columns for the first lead of each step."""
    track_window = _track_window()
    cumulative_window = track_window.rowsBetween(Window.unboundedPreceding, 0)
    steps_with_offsets = steps.withColumn(
        "touches_before", F.sum("touches").over(cumulative_window) - col("touches")
    )

    is_same_session = lag("session").over(track_window).eqNullSafe(col("session"))
    sessionized_steps = _with_sessions(
        steps_with_offsets, track_window, window_days
    ).withColumns(
        {
            "opening": when(~is_same_session, struct("lead_id", "touches_before")),
            "previous_source": when(
                is_same_session, lag("last_source").over(track_window)
            ),
            "ends_journey": ~lead("session")
            .over(track_window)
            .eqNullSafe(col("session")),
        }
    )
    return sessionized_steps.withColumn(
        "opening", last("opening", ignorenulls=True).over(cumulative_window)
    ).withColumns(
        {
            "journey_id": col("opening.lead_id"),
            "touch_no": col("touches_before") - col("opening.touches_before") + 1,
            "last_touch_date": F.max("lead_date").over(
                Window.partitionBy(*_TRACK_KEYS, "session")
            ),
        }
    )
