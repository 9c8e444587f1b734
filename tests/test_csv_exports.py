"""Tests for CSV parsing and ingestion. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, configured, rows
from touchline.plans.ingest import MissingExportError, RawLayer
from touchline.plans.layers import Layers
from touchline.schemas import CONVERSION_COLUMNS, EXPORT_COLUMNS, LEAD_COLUMNS
from touchline.sources.csv_exports import ingest_csv, parse_export, read_raw_csv
from touchline.sources.csv_records import read_records

COLUMNS = ("a", "b", "c")
LEAD_HEADER = ",".join(LEAD_COLUMNS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [None, 211])
def test_arbitrary_text_round_trips(spark, tmp_path, line_end, split_bytes):
    rng = random.Random(6)
    alphabet = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "x",
        "ß",
        "\0",
        "😀",
        chr(0xFFFF),
    ]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in COLUMNS]
        for _ in range(1_000)
    ]
    records.insert(300, ["longer than a split", "1,2,3\n" * 200, ""])
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        for record in [COLUMNS, *records]:
            quoting = (
                csv.QUOTE_ALL
                if "\r" in "".join(record) or rng.random() < 0.2
                else csv.QUOTE_MINIMAL
            )
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerow(record)

    with configured(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(split_bytes)} if split_bytes else {},
    ):
        assert_same_rows(
            (row["values"] for row in read_raw_csv(spark, str(tmp_path)).collect()),
            records,
        )
        assert_same_rows(
            rows(ingest_csv(spark, str(tmp_path), COLUMNS).fillna(""), *COLUMNS),
            records,
        )


@pytest.mark.parametrize("split_bytes", [10**6, 97])
def test_invalid_quoting_falls_back_to_single_line_record(spark, tmp_path, split_bytes):
    text = (
        "".join(
            random.Random(7).choices(
                ['"', ',"', '",', '""', ",", "x", "\n", '"\n'], k=3_000
            )
        )
        + "\n"
    )
    (tmp_path / "export.csv").write_text(text)
    field_pattern = '(?:"(?:[^"]|"")*+"|[^",\\n]*+)'
    expected = re.findall(f"({field_pattern}(?:,{field_pattern})*+|.*)\\n", text)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert rows(read_records(spark, str(tmp_path)), "record") == sorted(
            (record,) for record in expected
        )


@pytest.mark.parametrize("split_bytes", [10**6, 9])
def test_valid_records_between_unbalanced_quotes_are_preserved(
    spark, tmp_path, split_bytes
):
    (tmp_path / "export.csv").write_text(
        'a,b,c\n1,2,"open\n2,"Wien, Nord",x\n3,y,z\n4,2,shut"\n5,y,z\n'
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        parsed = rows(
            parse_export(read_records(spark, str(tmp_path)), COLUMNS), "a", "record"
        )
    assert parsed == [
        ("2", None),
        ("3", None),
        ("5", None),
        (None, '1,2,"open'),
        (None, '4,2,shut"'),
    ]


def test_empty_fields_are_null_and_whitespace_is_preserved(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        '\N{BYTE ORDER MARK}a,"b",c\n,"", ', encoding="utf-8"
    )
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(b"a,b,c\nNULL,\\N,a\n"))
    df = ingest_csv(spark, str(tmp_path), COLUMNS)
    assert rows(df, *COLUMNS) == [("NULL", "\\N", "a"), (None, None, " ")]
    assert df.dtypes[-1] == ("_loaded_at", "timestamp_ntz")


@pytest.mark.parametrize(
    "bad",
    ["1,2", "1,2,3,4", "", '1,x"y,3', '1,"x"y,3', '1,"never closed,3', '1, "2",3'],
)
def test_malformed_record_does_not_affect_adjacent_records(spark, tmp_path, bad):
    (tmp_path / "export.csv").write_text(
        f'a,b,c\n1,"x\ny",3\n{bad}\n4,5,6\n7,"x\ny",9\n'
    )
    parsed_df = parse_export(read_records(spark, str(tmp_path)), COLUMNS)
    assert rows(parsed_df, "a", "record") == [
        ("1", None),
        ("4", None),
        ("7", None),
        (None, bad),
    ]
    with pytest.raises(PySparkException, match="malformed record"):
        ingest_csv(spark, str(tmp_path), COLUMNS).count()


def test_builds_mart_directly_from_csv_files(spark, tmp_path):
    (tmp_path / "leads.csv").write_text(
        f'{LEAD_HEADER}\n1,a@x.example,auto,google,2025-01-01,"Wien\nx,y\nNord"\n'
    )
    (tmp_path / "conversions.csv").write_text(
        f'{",".join(CONVERSION_COLUMNS)}\n9,1,,"1,5",02.01.2025,"in\nreview"\n'
    )
    raw_dfs = (
        ingest_csv(spark, str(tmp_path / f"{name}.csv"), columns)
        for name, columns in EXPORT_COLUMNS.items()
    )
    assert rows(Layers(*raw_dfs).mart, "region", "conversion_id", "premium") == [
        ("Wien\nx,y\nNord", 9, 1.5)
    ]


def test_export_with_one_invalid_file_is_rejected_until_delivery_is_reloaded(
    spark, tmp_path
):
    raw_layer = RawLayer(spark, str(tmp_path / "raw"))
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "leads-1.csv").write_text(f"{LEAD_HEADER}\n1,,,,,\n")
    (delivery_dir / "leads-2.csv").write_text("id,mail\n2,,,,,\n")
    assert raw_layer.load("leads", 7, str(delivery_dir)) == {"unexpected header": 1}
    assert raw_layer.read("leads").isEmpty()
    assert rows(raw_layer.rejections("leads"), "delivery_id", "problem", "record") == [
        (7, "unexpected header", "id,mail")
    ]

    (delivery_dir / "leads-2.csv").write_text(f"{LEAD_HEADER}\n2,,,,,\n")
    for ignored_file in ("leads-1.csv.bak", "leads-old.csv", "leads_backup"):
        (delivery_dir / ignored_file).write_text(f"{LEAD_HEADER}\n1,,,,,\n")
    for _ in range(2):
        assert raw_layer.load("leads", 7, str(delivery_dir)) == {}
        assert rows(raw_layer.read("leads"), "delivery_id", "lead_id") == [
            (7, "1"),
            (7, "2"),
        ]
    assert raw_layer.rejections("leads").isEmpty()


def test_export_requires_at_least_a_header(spark, tmp_path):
    raw_layer = RawLayer(spark, str(tmp_path / "raw"))
    (tmp_path / "leads.csv").write_text("")
    for export in ("leads", "conversions"):
        with pytest.raises(MissingExportError):
            raw_layer.load(export, 1, str(tmp_path))
    (tmp_path / "leads.csv").write_text(LEAD_HEADER)
    assert raw_layer.load("leads", 1, str(tmp_path)) == {}
