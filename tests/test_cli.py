from __future__ import annotations

import pytest

from tests.support import SimulatedCrash, configured, interrupted_at_commit, rows
from tests.test_daily import make_delivery
from touchline.cli import main
from touchline.plans.warehouse import Warehouse
from touchline.schemas import CONVERSION_COLUMNS, LEAD_COLUMNS
from touchline.session import SETTINGS_CONFIG_KEY
from touchline.sources.tables import read_table


@pytest.fixture(autouse=True)
def restored_session(spark):
    """Restore the shared SparkSession's config after each test, since the CLI modifies it."""
    with configured(
        spark, {SETTINGS_CONFIG_KEY: "{}", "spark.sql.session.timeZone": "UTC"}
    ):
        yield


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "lead_attribution" in capsys.readouterr().out


def test_run_applies_settings_and_saves_result(spark, sample_dir, tmp_path):
    (tmp_path / "settings.json").write_text('{"window_days": 3}')
    command = [
        "run",
        "conversion_maturity_curve",
        "--data",
        sample_dir,
        "--save",
        str(tmp_path / "curve"),
    ]
    assert main(["--settings", str(tmp_path / "settings.json"), *command]) == 0
    assert max(rows(spark.read.parquet(str(tmp_path / "curve")), "age_days")) == (3,)


def test_daily_sql_and_audit_commands_end_to_end(tmp_path, capsys):
    # Synthetic delivery with one lead and one contract.
    (tmp_path / "leads.csv").write_text(
        f"{','.join(LEAD_COLUMNS)}\n1,a@x.example,auto,google,2025-01-01,Wien\n"
    )
    (tmp_path / "conversions.csv").write_text(
        f'{",".join(CONVERSION_COLUMNS)}\n9,1,A@x.example,"12,5",02.01.2025,aktiv\n'
    )
    root_args = ["--root", str(tmp_path / "state")]

    assert (
        main(
            [
                "daily",
                str(tmp_path),
                *root_args,
                "--delivery-id",
                "1",
                "--arrived-at",
                "2025-01-03T06:00+01:00",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "daily",
                str(tmp_path / "absent"),
                *root_args,
                "--delivery-id",
                "2",
                "--retry-wait",
                "0",
            ]
        )
        == 1
    )
    assert (
        main(["sql", *root_args, "SELECT total_active_premium FROM customer_lifecycle"])
        == 0
    )
    assert main(["sql", *root_args, "DROP VIEW customer_lifecycle"]) == 2
    assert main(["audit", *root_args, "runs"]) == 0
    output = capsys.readouterr().out
    assert "stopped at load" in output and output.count("12.50") == 3


def test_resumed_delivery_does_not_supersede_later_delivery(spark, tmp_path):
    def run_daily(day: int) -> int:
        options = [
            "--root",
            str(tmp_path / "state"),
            "--delivery-id",
            str(day),
            "--retry-wait",
            "0",
        ]
        return main(["daily", make_delivery(tmp_path, day, f"{day}0").folder, *options])

    with interrupted_at_commit("/state/history/"), pytest.raises(SimulatedCrash):
        run_daily(1)
    assert run_daily(2) == run_daily(1) == 0
    warehouse = Warehouse(spark, str(tmp_path / "state"))
    for table in ("lead_attribution", "stage_conversions"):
        assert rows(warehouse.query(f"SELECT premium FROM {table}")) == [(20,)]
    assert rows(
        warehouse.query("SELECT premium, valid_to IS NULL FROM contract_history")
    ) == [(10, False), (20, True)]


def test_profile_accepts_arbitrary_csv_header(tmp_path, capsys):
    (tmp_path / "leads.csv").write_text("postcode\nA-1010\n1,2\n")
    assert main(["profile", str(tmp_path)]) == 0
    captured = capsys.readouterr()
    assert "A-9999" in captured.out and "wrong number of fields" in captured.err


def test_stream_processes_available_input_files(spark, sample_dir, tmp_path, capsys):
    read_table(spark, sample_dir, "raw_leads").write.parquet(
        str(tmp_path / "inbox" / "raw_leads")
    )
    assert (
        main(
            [
                "stream",
                "monthly-volume",
                "--inbox",
                str(tmp_path / "inbox"),
                "--root",
                str(tmp_path / "state"),
            ]
        )
        == 0
    )
    assert "newsletter" in capsys.readouterr().out
