"""Small random tables with a high rate of edge cases: ties, conflicts, missing data and boundary values.

All addresses, amounts and deliberately malformed records are synthetic test data.
"""

from __future__ import annotations

import random
from dataclasses import astuple
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.quality.rules import Rule
from touchline.quality.standard import standard_rules
from touchline.schemas import EXPORT_COLUMNS, TABLE_SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
PLACEHOLDER_EMAIL = "nobody@portal.example"
NAMES = ["anna", "bö", "chris", "dana+1", *(f"p{number}" for number in range(40))]
MALFORMED_EMAILS = [
    None,
    "",
    "  ",
    "anna",
    "anna@",
    "a@b@c.example",
    "\tanna@x.example",
    "@x.example",
]
MALFORMED_DATES = [
    None,
    " ",
    "2024-02-30",
    "19/03/2025",
    "9.3.2025",
    "2025/04/13",
    "13-04-2025",
    "04-13-2025",
    "00.00.0000",
]
MALFORMED_DATES += [
    "0000-01-01",
    "offen",
    "2025-05-01\n",
    "2025.13.04",
    "2025-05-01 00:00:00",
]
PREMIUMS = [
    "100",
    "100.00",
    "100,0",
    "250.5",
    "2,415",
    "0",
    "-73,36",
    "1e3",
    " 999.99",
    "12345678,9",
    ".5",
    "+7.",
]
MALFORMED_PREMIUMS = [
    None,
    " ",
    "1.480,25",
    "12 EUR",
    "99999999999",
    "k.A.",
    "-",
    "1_000",
]
STATUSES = (
    ["active"] * 4
    + ["cancelled"] * 3
    + ["pending", "ACTIVE", "Aktiv ", "storniert", "  ", None]
)
CSV_FIELDS = [
    "x",
    "",
    '""',
    " ",
    "ä",
    "#",
    "\\",
    '"a,b"',
    '"\\"',
    '"say ""hi"""',
    '"a\nb"',
    '"\n"',
    '"a\n\n,""\r\nb,"',
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    leads = {
        2**40 + offset: (_random_email(rng), _random_date(rng))
        for offset in rng.sample(range(2_000), 450)
    }
    contracts = [
        _generate_contract(rng, 2**41 + offset, leads)
        for offset in rng.sample(range(1_000), 150)
    ]
    raw_lead_ids = [
        *leads,
        *rng.choices(list(leads), k=70),
        *[min(leads)] * 8,
        None,
        None,
    ]
    contract_rows = (
        contracts
        + rng.choices(contracts, k=15)
        + [_generate_contract(rng, row[0], leads) for row in contracts[:12]]
    )
    contract_rows.append(_generate_contract(rng, None, leads))
    return {
        "raw_leads": [
            _generate_raw_lead(rng, lead_id, leads) for lead_id in raw_lead_ids
        ],
        "raw_conversions": [
            (*_format_raw_contract(rng, row), _random_load_time(rng))
            for row in contract_rows
        ],
        "conversion_exports": _generate_exports(rng, contracts[:40]),
        "export_records": _generate_csv_records(rng),
        "deliveries": [
            (3, date(2025, 10, 25), datetime(2025, 10, 25, 4)),
            (1, date(2025, 10, 26), datetime(2025, 10, 26, 4, 30)),
            (2, date(2025, 10, 25), datetime(2025, 10, 26, 4, 30)),
            (4, date(2025, 10, 27), datetime(2025, 10, 27, 5, 0, 1)),
            (5, date(2025, 10, 28), datetime(2025, 10, 28, 5)),
            (2**33, date(2025, 10, 29), datetime(2025, 10, 29, 3)),
        ],
        "quality_rules": [
            astuple(rule)[:-1] for rule in [*standard_rules(), *_edge_case_rules()]
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables and return the data directory. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _random_email(rng: random.Random) -> str | None:
    regular_email = f"{rng.choice(NAMES)}@{rng.choice('xxxy')}.example"
    return rng.choices(
        [PLACEHOLDER_EMAIL, regular_email, rng.choice(MALFORMED_EMAILS)], [33, 60, 7]
    )[0]


def _random_date(rng: random.Random) -> date:
    """Sample a date from clusters 20 days apart, so that gaps of 0, 39, 40 and 41 days are all common."""
    return date(2025, 1, 1) + timedelta(days=20 * rng.randrange(14) + rng.randrange(2))


def _random_load_time(rng: random.Random) -> datetime:
    return rng.choices(
        [datetime(2025, 3, 1, 5), datetime(2025, 9, 1), datetime(2025, 10, 1)],
        [8, 1, 1],
    )[0]


def _generate_raw_lead(rng: random.Random, lead_id: int | None, leads: dict) -> tuple:
    email, day = (
        leads[lead_id]
        if lead_id and rng.random() < 0.9
        else (_random_email(rng), _random_date(rng))
    )
    vertical = rng.choice(
        ["auto"] * 9 + ["leben"] * 3 + ["auto ", "Auto", "unknown", "", None]
    )
    source = rng.choice(
        ["google", "newsletter", "direct"] * 5
        + [f"{NBSP}direct", "a > b", "(missing)", None]
    )
    region = rng.choice(["Wien", "Wien", "Tirol", "Kärnten", " ", None])
    return (
        _format_id(rng, lead_id),
        _format_email(rng, email),
        vertical,
        source,
        _format_date(rng, day),
        region,
        _random_load_time(rng),
    )


def _generate_contract(
    rng: random.Random, conversion_id: int | None, leads: dict
) -> tuple:
    lead_id = rng.choices([rng.choice(list(leads)), max(leads)], [4, 1])[0]
    email, day = leads[lead_id]
    return (
        conversion_id,
        rng.choices([lead_id, None, 7], [17, 1, 2])[0],
        email if rng.random() < 0.9 else _random_email(rng),
        rng.choice(PREMIUMS * 3 + MALFORMED_PREMIUMS),
        day
        + timedelta(days=rng.choice([-1, 0, 0, 1, 19, 20, 21, 39, 40, 40, 41, 100])),
        rng.choice(STATUSES),
    )


def _format_raw_contract(rng: random.Random, contract: tuple) -> tuple:
    conversion_id, lead_id, email, premium, day, status = contract
    return (
        _format_id(rng, conversion_id),
        _format_id(rng, lead_id),
        _format_email(rng, email),
        premium,
        _format_date(rng, day),
        status,
    )


def _generate_exports(rng: random.Random, contracts: list[tuple]) -> list[tuple]:
    """Generate conversion export snapshots. Two share a date, and one contains only a row with a null id."""
    export_times = [
        datetime(2025, 2, 1, 5),
        datetime(2025, 2, 1, 23),
        *(datetime(2025, 2, day, 0, 0, 0, 7) for day in (3, 9, 12)),
    ]
    rows = [
        (None, "1", "a@x.example", "1", "2025-01-01", "active", datetime(2025, 2, 5))
    ]
    for export_time in export_times:
        for index, (conversion_id, lead_id, email, premium, day, status) in enumerate(
            contracts
        ):
            premium = rng.choice([premium] * 6 + [rng.choice(PREMIUMS), None])
            status = rng.choice([status, status, rng.choice(STATUSES)])
            contracts[index] = (
                conversion_id,
                lead_id,
                rng.choice([email] * 5 + [_random_email(rng)]),
                premium,
                day,
                status,
            )
            rows += [
                (*_format_raw_contract(rng, contracts[index]), export_time)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
            ]
    return rows


def _generate_csv_records(rng: random.Random) -> list[tuple]:
    """Generate raw CSV records. Delivery 5 has no files, and deliveries 2 to 4 each have one malformed export."""
    malformed_records = {
        (2, "leads"): ['1,b"c,d,e,f,g', "", "1,2,3"],
        (3, "conversions"): ['1,"b"c,d,e,f,g', '1,2,3,4,5,"a\nb",7'],
    }
    rows = []
    for delivery_id in (1, 2, 3, 4, 2**33):
        for export, columns in EXPORT_COLUMNS.items():
            for num_records in (12, 0, 5):
                header = ",".join(
                    f'"{name}"' if rng.random() < 0.1 else name for name in columns
                )
                records = [
                    ",".join(rng.choices(CSV_FIELDS, k=6)) for _ in range(num_records)
                ]
                if num_records == 5:
                    records += malformed_records.get((delivery_id, export), [])
                    header = (
                        header.upper()
                        if (delivery_id, export) == (4, "leads")
                        else header
                    )
                file_id = len(rows)
                rows += [
                    (file_id, 3 * n + 1, delivery_id, export, text)
                    for n, text in enumerate([header, *records])
                ]
    rng.shuffle(rows)
    return rows


def _edge_case_rules() -> list[Rule]:
    return [
        Rule(
            201,
            "staging",
            "stage_leads",
            "unique",
            ("email", "vertical", "created_at"),
            severity="warn",
        ),
        Rule(
            202,
            "marts",
            "lead_attribution",
            "range",
            ("premium",),
            max_value=200,
            only_if="is_first_touch",
        ),
        Rule(
            203,
            "marts",
            "lead_attribution",
            "at_most",
            ("lead_date", "signed_date"),
            baseline_per_mille=500,
        ),
        Rule(
            204,
            "marts",
            "customer_lifecycle",
            "relationship",
            ("customer_email",),
            ("stage_leads", "email"),
        ),
        Rule(
            205,
            "marts",
            "customer_lifecycle",
            "accepted_values",
            ("conversions",),
            ("0", "1", "it's"),
        ),
        Rule(206, "raw", "raw_leads", "shape", ("region",), ("Aa",)),
        Rule(207, "raw", "raw_leads", "assertion", (), ("raw_format_violations",)),
        Rule(
            208,
            "raw",
            "raw_conversions",
            "range",
            ("premium",),
            min_value=1,
            max_value=250,
        ),
        Rule(
            209,
            "raw",
            "raw_conversions",
            "relationship",
            ("lead_id",),
            ("lead_attribution", "lead_id"),
        ),
    ]


def _format_id(rng: random.Random, record_id: int | None) -> str | None:
    return (
        rng.choice([None, " "])
        if record_id is None
        else rng.choice(["{}"] * 5 + [" {} ", "00{}"]).format(record_id)
    )


def _format_email(rng: random.Random, email: str | None) -> str | None:
    return email and rng.choice([email] * 4 + [email.upper(), f" {NBSP}{email} "])


def _format_date(rng: random.Random, day: date) -> str | None:
    formatted = day.strftime(
        rng.choice(["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", f"{NBSP}%Y-%m-%d "])
    )
    return formatted if rng.random() < 0.93 else rng.choice(MALFORMED_DATES)
