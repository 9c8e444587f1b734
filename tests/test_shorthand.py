"""Check that dictionary encoding preserves rows across a shuffle."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest

from tests.support import rows
from touchline.operators.shorthand import (
    MAX_ENCODED_COLUMNS,
    MAX_LABELS,
    DictionaryEncoder,
)
from touchline.sources.tables import create_control_table


def test_encoding_round_trips_labels_and_dates(spark):
    columns = [f"text_{i}" for i in range(MAX_ENCODED_COLUMNS)]
    labels = ["", *(f"it's {i}" for i in range(1, MAX_LABELS))]
    strings = [None, labels[0], labels[-1], "Kärnten"]
    dates = [None, date.min, date(1969, 12, 31), date(1970, 1, 1), date.max]
    input_rows = [
        (key, *values)
        for key, values in enumerate(product(dates, *[strings] * MAX_ENCODED_COLUMNS))
    ]
    df = create_control_table(
        spark,
        input_rows,
        "id bigint, day date, " + ", ".join(f"{name} string" for name in columns),
    )
    shuffled_df = DictionaryEncoder(dict.fromkeys(columns, labels)).repartition(
        df, "id", "day"
    )
    assert shuffled_df.schema == df.schema and rows(shuffled_df) == input_rows


def test_encoder_learns_only_most_frequent_labels(spark):
    sample_df = spark.range(1_000).selectExpr(
        "if(id < 400, 'top', string(id % 100)) AS many",
        "string(id) AS once",
        "string(NULL) AS never",
    )
    labels = DictionaryEncoder.learn(sample_df, sample_df.columns).labels
    assert (
        list(labels) == ["many"]
        and labels["many"][0] == "top"
        and len(labels["many"]) == MAX_LABELS
    )


def test_encoder_rejects_too_many_columns():
    with pytest.raises(ValueError, match="at most"):
        DictionaryEncoder({str(i): ["a"] for i in range(MAX_ENCODED_COLUMNS + 1)})
