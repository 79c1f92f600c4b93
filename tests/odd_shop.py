"""Generate a small shop dataset that frequently hits the edge cases the schemas allow.

All people, addresses, URLs and malformed records are synthetic. Values are sampled from short lists,
producing duplicate keys, tied versions, orphaned rows and a hot key that holds a third of each table.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.shop import CUSTOMERS, ENTITIES, Entity

EXTREME_IDS = [-(2**63), -7, 0, 2**40, 2**63 - 1]
KEYS = {
    "customer_id": [*range(1, 25), *EXTREME_IDS],
    "product_id": [*range(1, 90), *EXTREME_IDS],
    "order_id": [*range(1, 70), *EXTREME_IDS],
    "order_item_id": [*range(1, 700), *EXTREME_IDS],
    "payment_id": [*range(1, 90), *EXTREME_IDS],
}
BLANKS = ["", " ", "\t", "\u00a0", "n/a"]
DAYS = [
    date(2023, 12, 30) + timedelta(days)
    for days in (0, 1, 2, 2, 30, 60, 61, 62, 93, 278, 340)
]
MIDNIGHTS = [
    datetime(2024, month, day, tzinfo=UTC)
    for month, day in ((1, 1), (3, 1), (4, 1), (10, 3), (12, 1))
]
BOUNDARY_TIMESTAMPS = [
    midnight + timedelta(microseconds=offset)
    for midnight in MIDNIGHTS
    for offset in (-1, 0, 1)
]
MONEY = [
    Decimal(text)
    for text in (
        "0",
        "0.01",
        "4.99",
        "5",
        "20",
        "499.99",
        "500",
        "-3.50",
        "99999999.99",
    )
]
SUB_CENT_MONEY = [
    Decimal(text)
    for text in ("0.005", "-0.005", "0.0049999999", "19.9999999999", "1.115")
]
NAMES = ["Ana", " ana ", "ÉLODIE", "o'neil", "两  个", "x" * 5000, *BLANKS]
PLACES = ["new  york", " NEW YORK ", "saint-étienne", "Unknown", "-", "łódź", *BLANKS]
VALUES_BY_COLUMN = {
    "first_name": NAMES,
    "last_name": NAMES,
    "email": [
        *(f"u{n}@shop.example" for n in range(40)),
        " U1@SHOP.example ",
        "555 1",
        *BLANKS,
    ],
    "phone": [
        *(f"555 {n}" for n in range(20)),
        " 555 1 ",
        "+999 000 0000000",
        " +999 000 0000000",
        *BLANKS,
    ],
    "city": PLACES,
    "country": PLACES,
    "product_name": ["tin kettle 1", " Tin Cup ", "wool sock", "茶", *BLANKS],
    "category": [
        "kitchen",
        " KITCHEN ",
        "pet care",
        "Pet - Care",
        "kids' toys",
        "3d",
        "茶",
        "misc",
        *BLANKS,
    ],
    "brand": ["Tor", " Tor", "tor", *BLANKS],
    "in_stock": [True, False],
    "status": [
        "completed",
        " COMPLETED ",
        "pending",
        "cancelled",
        "returned\t",
        "shipped",
        "",
    ],
    "quantity": [1, 1, 2, 3, 0, -2, 100, 101],
    "payment_method": [
        "card",
        " CARD ",
        "paypal",
        "bank_transfer",
        "cash",
        "cash\t",
        "voucher",
        "émoji",
        "",
    ],
    "payment_status": ["paid", " Paid", "pending", "refunded", "failed", ""],
    "updated_at": BOUNDARY_TIMESTAMPS,
    **dict.fromkeys(["signup_date", "order_date", "payment_date"], DAYS),
    **dict.fromkeys(["price", "unit_price", "total_amount", "amount"], MONEY),
}
METADATA_JSON_SAMPLES = [
    None,
    "",
    "[]",
    "{}",
    '{"changes":[]}',
    '{"changes":[null]}',
    '{"changes":"[1]"}',
    '{"changes":[{',
]

CSV_LINES = [
    '1,Ana,"O""Neil, Jr",a@shop.example,,"", x ,2024-02-29,2024-02-29 23:59:59',
    "-9223372036854775808,两,\t,b@shop.example,1,2,3,1999-01-01,1999-01-01 00:00:00",
    "9223372036854775808,A,B,c@shop.example,1,2,3,2024-01-01,2024-01-01 00:00:00",
    "2.0,A,B,c@shop.example,1,2,3,2024-01-01,2024-01-01 00:00:00",
    '3,"A,B,c@shop.example,1,2,3,2024-01-01,2024-01-01 00:00:00',
    '4,"",B,c@shop.example,1,2,3,2024-01-01,2024-01-01 00:00:00',
    "5,A,B,c@shop.example,1,2,3,2023-02-29,2024-01-01 00:00:00",
    "6,A,B,c@shop.example,1,2,3,2024-01-01,2024-01-01",
    "7,A,B,c@shop.example,1,2,3,2024-01-01,2024-01-01 00:00:00,",
    "8,A,B",
    "",
]
URLS = [
    None,
    "",
    "a.example",
    "http://a.example:80?ref=1/2",
    "HTTPS://a.example/p/",
    "android-app://a.example/p?xref=2&utm_source=",
    "https://b.example/go?to=http://a.example/?ref=xref=y&utm_source=mail#top",
]
PAYLOAD_FIELDS = {
    "id": [*map(str, range(80, 100)), '"7"', "7.5", "null", "9223372036854775808"],
    "title": ['"kettle"', '" caf\\u00e9 "', '""', '"cup"', "5"],
    "price": [
        "1.005",
        "0",
        "12",
        "1e2",
        "-0.004",
        "-1",
        "99999999.994",
        "99999999.995",
        '"3.50"',
    ],
    "category": ['"kitchen"', "null", "7", '["a"]'],
    "brand": ['"Tor"', "{}"],
    "stock": [
        '{"available":false}',
        '{"available":"false"}',
        '{"available":true}',
        "false",
    ],
    "origin": [
        '{"lat":48.5,"lon":2}',
        '{"lat":-33,"lon":-70.25}',
        '{"lat":"1","lon":2}',
        "[1,2]",
    ],
    "depot": [
        '{"name":"n\\u00f6rd","lat":48.5,"lon":2}',
        '{"lat":0,"lon":179.9}',
        '{"name":"x","lat":1}',
    ],
}


def write_shop_tables(output_dir: Path, schema_dir: Path, seed: int | None) -> str:
    """Write the twelve tables using the schemas in `schema_dir`. If `seed` is None, the tables are empty."""
    for name, records in _tables(random.Random(seed)).items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([] if seed is None else records, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, list[dict]]:
    tables = {
        "customer_csv_lines": _generate_csv_lines(rng),
        "product_feed": _generate_feed_rows(rng),
    }
    for entity in ENTITIES:
        source_rows = [
            _generate_source_row(rng, entity, key)
            for key in KEYS[entity.key]
            if key == 1 or rng.random() < 0.9
        ]
        tables[f"src_{entity.name}"] = source_rows
        tables[f"raw_{entity.name}"] = _generate_bronze_rows(rng, entity, source_rows)
    return tables


def _random_value(rng: random.Random, column: str):
    if column in KEYS:
        return 1 if rng.random() < 1 / 3 else rng.choice(KEYS[column])
    return rng.choice(VALUES_BY_COLUMN[column])


def _generate_source_row(rng: random.Random, entity: Entity, key: int) -> dict:
    null_fields = {name: None for name in entity.optional if rng.random() < 0.2}
    return (
        {name: _random_value(rng, name) for name in entity.columns}
        | null_fields
        | {entity.key: key}
    )


def _generate_bronze_rows(
    rng: random.Random, entity: Entity, source_rows: list[dict]
) -> list[dict]:
    other_versions = [
        _generate_source_row(rng, entity, _random_value(rng, entity.key))
        for _ in source_rows
    ]
    rows = []
    for row in [*source_rows, *other_versions]:
        not_synced_yet = (
            row.get("updated_at") == BOUNDARY_TIMESTAMPS[-1]
            or row.get("order_item_id", 0) >= 2**40
        )
        if not_synced_yet or rng.random() < 0.1:
            continue
        money_columns = [
            name for name, value in row.items() if isinstance(value, Decimal)
        ]
        corrupted_fields = {
            name: rng.choice(SUB_CENT_MONEY)
            for name in money_columns
            if rng.random() < 0.2
        }
        corrupted_fields |= {name: None for name in row if rng.random() < 0.08}
        metadata = {
            "_raw_id": f"{rng.getrandbits(64):x}",
            "_extracted_at": rng.choice(BOUNDARY_TIMESTAMPS),
            "_meta": rng.choice(METADATA_JSON_SAMPLES),
            "_generation_id": rng.randint(1, 3),
        }
        rows += [row | corrupted_fields | metadata] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(CUSTOMERS.columns)
    files = {
        name: [header, *rng.choices(CSV_LINES, k=30)]
        for name in ("a.csv", "_b.csv", "c d/é=1.csv")
    }
    lines = [
        {"file_name": name, "line": line}
        for name, content in files.items()
        for line in content
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    def generate_payload() -> str | None:
        field_names = rng.sample(list(PAYLOAD_FIELDS), rng.choice([7, 8, 8]))
        valid_json = (
            "{"
            + ",".join(
                f'"{name}":{rng.choice(PAYLOAD_FIELDS[name])}' for name in field_names
            )
            + "}"
        )
        malformed = [
            None,
            "",
            valid_json[:-1],
            f"[{valid_json}]",
            f"{valid_json}x",
            f"{valid_json},{valid_json}",
            f'{valid_json},"more":1',
        ]
        return rng.choice(malformed) if rng.random() < 0.3 else valid_json

    return [
        {
            "payload_id": n,
            "fetched_at": rng.choice(BOUNDARY_TIMESTAMPS),
            "listing_url": rng.choice(URLS),
            "payload": generate_payload(),
        }
        for n in range(400)
    ]
