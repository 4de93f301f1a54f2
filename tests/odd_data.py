"""Generate small synthetic input tables that are much dirtier than production data.

Values are sampled from small pools, so ties, duplicates, corrections and orphaned foreign keys
are common. All names, addresses and numbers are fictitious.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.functions.cells import ID
from tillhouse.sources.layouts import DAILY_LAYOUTS, ITEMS, ORDERS, Field, Layout

STORES = ("4100", "41000", "07")
DATES = sorted(
    {
        date(2024, 1, 2),
        date(2024, 3, 10),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 3, 9),
    }
    | {date(2025, 3, 29) - timedelta(weeks=weeks) for weeks in range(6)}
    | {date(2025, 3, day) for day in (24, 25, 28, 30, 31)}
)
FIRST_ID = 900_000_000_000_000_001

LABELS = [
    "Hall",
    "hall",
    "Hall ",
    "Carry Out",
    "Scan",
    "Café",
    '6" "sub", hot',
    "two\nlines",
    "é",
]
TEXT_VALUES = {
    "status": ["CAPTURED", "CAPTURED", "AUTHORIZED", "DENIED", "VOIDED", "captured"],
    "payment_type": ["Cash", "Cash", "Credit", "cash"],
    "server_name": ["Gil Test", "Ada Test", "Desk"],
    "employee_name": ["Test, Gil", "Test, Ada", "Desk", "Test, Gil, Jr"],
    "station_name": ["Grill", "grill"],
    "drawer_name": ["Till", "Unspecified"],
    "revenue_center": ["Bar", "Unspecified", "None"],
    "email": [
        f"{space}Guest{n}@test.example" for n in range(150) for space in ("", " ")
    ]
    + [" "],
    "phone": [f"(000) 000-{n:04d}" for n in range(300)] + ["none given"] * 200,
}
VALID_VALUES = {
    "money": [
        "0",
        "2.50",
        "10.00",
        " 10 ",
        "-3.20",
        "1.005",
        "1.2045e3",
        "+.5",
        "9999999999.99",
    ],
    "quantity": ["1", "1.0", "0.5", "-1", "7.335"],
    "whole": ["0", "2", "2.0", " -1", "+3"],
    "boolean": ["false", "false", "FALSE", " True "],
    "duration": ["00:20:09", "-1:30:00", "0:75:+5", "00:00:01", "500000:00:00"],
}
DIRTY_VALUES = [
    None,
    "",
    "N/A",
    "None",
    " NA",
    "$1.50",
    "1,204.00",
    "1e10",
    "2.5",
    "yes",
    "2/30/25 1:05 PM",
]


def _random_timestamp(rng: Random, day: date) -> str:
    minutes = rng.choice([120, 135, 150, 151, 240, 270, 720, 1425, 1440, 1455, 1600])
    timestamp = datetime.combine(day, time()) + timedelta(minutes=minutes)
    return timestamp.strftime(
        rng.choice(["%-m/%-d/%y %-I:%M %p", "%m/%d/%Y %I:%M %p", " %Y-%m-%d %H:%M:01"])
    )


def _random_cell(
    rng: Random, field: Field, day: date, ids: dict[str, list[int]], error_rate: float
):
    if field.cell is ID:
        if rng.random() < error_rate:
            return rng.choice([None, FIRST_ID + rng.randrange(12)])
        return rng.choice(ids.get(field.name) or [FIRST_ID + n for n in range(5)])
    if rng.random() < error_rate:
        return rng.choice(DIRTY_VALUES)
    if field.cell.name == "time":
        return _random_timestamp(rng, day)
    return rng.choice(
        VALID_VALUES.get(field.cell.name) or TEXT_VALUES.get(field.name, LABELS)
    )


def _file_bytes(rng: Random, layout: Layout, records: list[dict]) -> bytes:
    fields = [field for field in layout.fields if rng.random() > 0.04]
    if rng.random() < 0.3:
        rng.shuffle(fields)
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, lineterminator=line_ending)
    writer.writerow(rng.choice([f.header, f.other_header or f.header]) for f in fields)
    for record in records:
        cells = [record[field.name] for field in fields]
        writer.writerow(rng.choice([cells] * 8 + [cells[:-2], [*cells, ""]]))
        buffer.write(rng.choice(["", "", "", line_ending]))
    body = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return body.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]))


def _generate_export_tables(rng: Random) -> dict[str, pa.Table]:
    records: dict[Layout, list[dict]] = {layout: [] for layout in DAILY_LAYOUTS}
    unrecognized_paths = [
        "07/20250230/OrderDetails.csv",
        "07/20250402/old/OrderDetails.csv",
        "8/20250101/a.txt",
    ]
    files = [
        (path, datetime(2025, 4, 3), b"Order Id\n1\n") for path in unrecognized_paths
    ]
    files.append(("07/20250401/OrderDetails.csv", datetime(2025, 4, 2), b""))
    for index, (store, day) in enumerate(
        (store, day) for store in STORES for day in DATES
    ):
        error_rate, base_id = rng.choice([0, 0.01, 0.05, 0.4]), FIRST_ID + 1000 * (
            index + 1
        )
        ids = {"check_id": [base_id + n for n in range(4)]}
        for layout in DAILY_LAYOUTS:
            if rng.random() < 0.12:
                continue
            arrived_at = datetime.combine(day, time()) + timedelta(
                hours=rng.choice([30, 48, 49, 600])
            )
            rows = []
            for line in range(rng.randint(1, 14 if layout == ITEMS else 6)):
                primary_key = (
                    {layout.key: [base_id + line]}
                    if layout.key != "modifier_selection_id"
                    else {}
                )
                rows.append(
                    {
                        f.name: _random_cell(rng, f, day, ids | primary_key, error_rate)
                        for f in layout.fields
                    }
                )
            if layout in (ORDERS, ITEMS):
                ids[layout.key] = [row[layout.key] for row in rows if row[layout.key]]
            rows += rng.sample(rows, rng.randint(0, 1))
            metadata = {
                "location_id": store,
                "business_date": day,
                "arrived_at": arrived_at,
            }
            records[layout] += [
                metadata | row | {"line_no": 2 * n + 1} for n, row in enumerate(rows)
            ]
            path = f"{store}/{day:%Y%m%d}/{layout.file_name}"
            files.append((path, arrived_at, _file_bytes(rng, layout, rows)))
    tables = {
        layout.table: pa.Table.from_pylist(rng.sample(rows, len(rows)))
        for layout, rows in records.items()
    }
    columns = map(list, zip(*files, strict=True))
    return tables | {
        "export_files": pa.table(list(columns), ["file_path", "arrived_at", "content"])
    }


def _generate_loyalty_tables(rng: Random) -> dict[str, pa.Table]:
    def build_table(
        key: str, num_rows: int, num_duplicates: int = 0, **pools: pa.Array
    ) -> pa.Table:
        columns = {
            name: pool.take([rng.randrange(len(pool)) for _ in range(num_rows)])
            for name, pool in pools.items()
        }
        row_indices = [
            *range(num_rows),
            *rng.choices(range(num_rows // 4), k=num_duplicates),
        ]
        return pa.table({key: range(1, num_rows + 1), **columns}).take(row_indices)

    def build_pool(*values: object, data_type: pa.DataType | None = None) -> pa.Array:
        return pa.array([*values, None], data_type)

    names = build_pool("Ann", "kelp", "", " Pad ", "Émile", "🦆")
    labels = build_pool(*LABELS)
    restaurant_ids = build_pool(1, 2, 3, 4, 99)
    customer_ids = build_pool(*range(1, 25), *[1] * 12, 99)
    dates = build_pool(*DATES)
    decimals = map(Decimal, ["0", "-3.20", "10.00", "10.01", "99.99", "250.50"])
    amounts = build_pool(*decimals, data_type=pa.decimal128(12, 2))
    points = build_pool(0, 15, 18, -5, 250, data_type=pa.int32())
    item_names = build_pool(
        *(rng.choices([*LABELS, "饺子🥟", None], k=n % 5) for n in range(40))
    )
    return {
        "restaurants": build_table(
            "restaurant_id",
            5,
            restaurant_name=build_pool("Quay", "quay"),
            address=labels,
        ),
        "guest_profiles": build_table(
            "customer_id",
            30,
            first_name=names,
            last_name=names,
            email=build_pool(
                "n kel@test.example", "A417@test.example", "a@test.example"
            ),
            phone=build_pool("000-417", "000-000"),
            loyalty_status=build_pool("active", "active", "Active", "inactive"),
            loyalty_points=points,
            member_number=labels,
            restaurant_id=restaurant_ids,
        ),
        "guest_orders": build_table(
            "guest_order_id",
            200,
            num_duplicates=40,
            customer_id=customer_ids,
            restaurant_id=restaurant_ids,
            order_date=dates,
            order_type=build_pool("Seated", "seated"),
            amount=amounts,
            tip=amounts,
            tip_percent=points,
            server_name=labels,
            item_names=item_names,
        ),
        "campaign_messages": build_table(
            "message_id",
            200,
            num_duplicates=40,
            customer_id=customer_ids,
            campaign=labels,
            channel=build_pool("Email", "SMS", "sms"),
            sent_date=dates,
            status=build_pool("OPENED", "OPENED", "opened", "SENT"),
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write every input table to `output_dir` as Parquet."""
    rng = Random(seed)
    for name, table in (
        _generate_export_tables(rng) | _generate_loyalty_tables(rng)
    ).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
