"""Reduce shuffle size by bit-packing a row's date and dictionary-encoded labels into one bigint."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_from_unix_date,
    desc,
    get,
    lit,
    row_number,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    when,
)

# Five 6-bit codes, a 32-bit date and its not-null flag take up 63 bits.
MAX_ENCODED_COLUMNS = 5
MAX_LABELS = 63
_RARE_LABEL_THRESHOLD = 2


@dataclass(frozen=True)
class DictionaryEncoder:
    """Lossless encoder for the frequent ``labels`` of string columns. Other values pass through unencoded."""

    labels: dict[str, list[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.labels) > MAX_ENCODED_COLUMNS or any(
            len(values) > MAX_LABELS for values in self.labels.values()
        ):
            raise ValueError(
                f"a shorthand has at most {MAX_ENCODED_COLUMNS} columns of {MAX_LABELS} labels"
            )

    @classmethod
    def learn(cls, sample: DataFrame, columns: Sequence[str]) -> DictionaryEncoder:
        """Build an encoder from the most frequent values of each column in ``sample``."""
        counts = (
            sample.unpivot([], list(columns), "name", "label")
            .dropna()
            .groupBy("name", "label")
            .count()
        )
        rank = row_number().over(
            Window.partitionBy("name").orderBy(desc("count"), "label")
        )
        ranked = counts.filter(col("count") > _RARE_LABEL_THRESHOLD).select(
            "name", rank.alias("place"), "label"
        )
        labels: dict[str, list[str]] = {}
        for name, _, label in sorted(
            ranked.filter(col("place") <= MAX_LABELS).collect()
        ):
            labels.setdefault(name, []).append(label)
        return cls(labels)

    def repartition(self, df: DataFrame, key: Column | str, day: str) -> DataFrame:
        """Like ``df.repartition(key)``, with a smaller shuffle. ``key`` must not reference ``day`` or encoded columns.

        Packed columns cannot be pruned individually, so use this when all columns are needed downstream.
        """
        labels = {
            name: values for name, values in self.labels.items() if name in df.columns
        }
        if not labels:
            return df.repartition(key)

        packed = lit(0).cast("bigint")
        packed_col = col("_packed")
        bit_offset = 0
        is_rare, unencoded, decoded = lit(False), [], {}
        for name, values in labels.items():
            dictionary = lit(values)
            bit_width = len(values).bit_length()
            code = array_position(dictionary, col(name))
            packed += shiftleft(coalesce(code, lit(0)), bit_offset)
            is_rare |= code == 0
            unencoded.append(when(code == 0, col(name)).alias(name))
            unpacked_code = (
                shiftright(packed_col, bit_offset)
                .bitwiseAND((1 << bit_width) - 1)
                .cast("int")
            )
            decoded[name] = coalesce(
                get(dictionary, unpacked_code - 1), col("_rare")[name]
            )
            bit_offset += bit_width

        # Encode dates as odd numbers so that 0 can represent null.
        packed += shiftleft(
            coalesce(unix_date(day).cast("bigint") * 2 + 1, lit(0)), bit_offset
        )
        unpacked_date = date_from_unix_date(
            shiftright(packed_col, bit_offset + 1).cast("int")
        )
        decoded[day] = when(shiftright(packed_col, bit_offset) != 0, unpacked_date)

        rare_values = when(is_rare, struct(*unencoded))
        encoded_df = df.select(
            packed.alias("_packed"),
            *df.drop(*decoded).columns,
            rare_values.alias("_rare"),
        )
        return encoded_df.repartition(key).withColumns(decoded).select(*df.columns)


NO_ENCODING = DictionaryEncoder()
