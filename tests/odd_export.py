"""Generate a small export covering a wide range of data quality edge cases.

All IDs, text and malformed values are synthetic. Values are drawn from small pools so that duplicate
keys and ties are common, and one hot key of each type accounts for about a third of the rows.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from starcart import tables

_INVALID_TIMESTAMPS = [
    "",
    " ",
    "unknown",
    "17/05/2023 21:46",
    "2023-02-30 00:00:00",
    "0000-00-00 00:00:00",
]
_EDGE_CASE_TIMESTAMPS = [
    "2023",
    "2023-3-5 7:8:9",
    "2023-03-12 02:30:00",
    "2021-11-30",
    "2024-02-01T00:00:00Z",
]
_EDGE_CASE_DOUBLES = [
    "",
    "12,5",
    "$9.90",
    "NaN",
    "-inf",
    "0",
    "-0.0",
    "-5.25",
    " 7.5\t",
    "1e2",
    "1.5d",
]
_EDGE_CASE_INTS = [
    "",
    "n/a",
    "1e2",
    "2147483648",
    "4.7",
    "4.0",
    "007",
    " 3 ",
    "-1",
    "0",
    "9",
]
_CITIES = [
    "São Lume",
    "sa\u0303o lume",
    "SÃO  LUME ",
    "sao\tlume",
    "Vale, Alto",
    'O "Porto"',
    " ",
]
_STATES = ["XA", "XA", "XB", "xb", "XC"]
_STATUSES = (
    "delivered delivered processing shipped canceled unavailable DELIVERED".split()
)
_CATEGORIES = ["toys", "tools", "books", "Toys", "games ", "lamps"]
_WORDS = [
    "late",
    "broken",
    "CAFÉ",
    "cafe\u0301",
    "cafe",
    "fine",
    "great",
    "a1b",
    "👍",
    "null",
]
_SEPARATORS = [" ", ", ", "\n", "\r\n", ' "', "\\", "\t", "  "]
_PREFIXES = {
    "00100": (-21.8, -49.9),
    "00101": (-21.9, -49.7),
    "00102": (-21.3, -49.9),
    "100": (10.0, 179.9),
    "00104": (10.0, -179.9),
    "00105": (89.9, 20.0),
    "00106": (0.0, 0.0),
}


class _ExportGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, prefix: str, num_keys: int) -> str:
        key_index = 0 if self.chance(1 / 3) else self.random.randrange(num_keys)
        return f"{prefix.upper() if self.chance(0.02) else prefix}{key_index}"

    def time(self, timestamp: datetime) -> str:
        if self.chance(0.08):
            return self.pick(_INVALID_TIMESTAMPS + _EDGE_CASE_TIMESTAMPS)
        return self.pick(["{}", "{}", "{}", " {} ", "{}.250", "{}-03:00"]).format(
            timestamp
        )

    def double(self, value: float) -> str:
        return self.pick(_EDGE_CASE_DOUBLES) if self.chance(0.12) else f"{value:.2f}"

    def integer(self, max_value: int) -> str:
        return (
            self.pick(_EDGE_CASE_INTS)
            if self.chance(0.15)
            else str(self.random.randint(1, max_value))
        )

    def message(self) -> str:
        words = self.random.choices(_WORDS, k=self.random.randrange(6))
        return "".join(word + self.pick(_SEPARATORS) for word in words)

    def day_of(self, order_id: str) -> datetime:
        days = int(order_id[1:]) * 37 % 700 // 3 * 3
        return datetime(2022, 1, 20, self.pick([0, 9, 23])) + timedelta(days=days)

    def rows(self, spec: tables.TableSpec, num_rows: int, row_factory) -> list[dict]:
        """Generate rows with random nulls in any column, then append some duplicates."""
        records = [
            {
                name: None if self.chance(0.05) else value
                for name, value in zip(spec.columns, row_factory())
            }
            for _ in range(num_rows)
        ]
        return records + self.random.choices(records, k=num_rows // 10)

    def address(self) -> list[str]:
        return [
            self.pick([*_PREFIXES, "99999"]),
            self.pick(_CITIES),
            self.pick(_STATES),
        ]

    def customer(self) -> list[str]:
        return [
            f"c{self.random.randrange(70)}",
            f"c{self.random.randrange(80)}",
            *self.address(),
        ]

    def seller(self) -> list[str]:
        return [self.key("s", 8), *self.address()]

    def point(self) -> list[str]:
        prefix = "00100" if self.chance(1 / 3) else self.pick(list(_PREFIXES))
        stddev = self.pick([0.05, 0.05, 0.05, 0.05, 3.0])
        coordinates = [
            self.double(self.random.gauss(mean, stddev)) for mean in _PREFIXES[prefix]
        ]
        return [prefix, *coordinates, self.pick(_CITIES), self.pick(_STATES)]

    def product(self) -> list[str]:
        counts = [self.integer(50) for _ in range(3)]
        measurements = [self.double(self.random.uniform(1, 90)) for _ in range(4)]
        return [self.key("p", 40), self.pick(_CATEGORIES), *counts, *measurements]

    def order(self) -> list[str]:
        order_id = self.key("o", 150)
        hour_offsets = [
            0,
            *[self.random.randint(-20, max_hours) for max_hours in (30, 100, 400, 400)],
        ]
        timestamps = [
            self.time(self.day_of(order_id) + timedelta(hours=offset))
            for offset in hour_offsets
        ]
        return [order_id, self.key("c", 75), self.pick(_STATUSES), *timestamps]

    def line(self) -> list[str]:
        order_id = self.key("o", 160)
        deadline = self.time(self.day_of(order_id) + timedelta(days=2))
        amounts = [self.double(self.pick([9.9, 19.99, 120.07])) for _ in range(2)]
        return [
            order_id,
            self.integer(3),
            self.key("p", 44),
            self.key("s", 9),
            deadline,
            *amounts,
        ]

    def payment(self) -> list[str]:
        payment_type = self.pick(["card", "voucher", "CARD"])
        amount = self.double(self.pick([19.8, 29.89]))
        return [
            self.key("o", 160),
            self.integer(2),
            payment_type,
            self.integer(6),
            amount,
        ]

    def review(self) -> list[str]:
        order_id = self.key("o", 160)
        day_offsets = [self.pick([-1, 0, 20, 60, 61]) for _ in range(2)]
        timestamps = [
            self.time(self.day_of(order_id) + timedelta(days=offset))
            for offset in day_offsets
        ]
        review_id = self.key("r", 300)
        score = self.integer(5)
        return [review_id, order_id, score, self.message(), self.message(), *timestamps]

    def updates(self) -> list[dict]:
        records = []
        for update_id, order in enumerate(self.rows(tables.ORDERS, 300, self.order)):
            if order["order_id"] and self.chance(0.3):
                order = order | {"order_id": self.key("new", 20)}
            changed_at = datetime(2024, 1, 1) + timedelta(
                hours=12 * self.random.randrange(30)
            )
            delay = timedelta(hours=self.pick([0, 1, 24, 25, 300]))
            is_deleted = self.chance(0.15)
            records.append(
                {
                    "update_id": update_id,
                    "changed_at": changed_at,
                    "received_at": changed_at + delay,
                    "is_deleted": is_deleted,
                    **({"order_id": order["order_id"]} if is_deleted else order),
                }
            )
        return records + self.random.choices(records, k=30)

    def file_text(self, spec: tables.TableSpec, rows: list[dict]) -> str:
        columns = list(spec.columns)
        header = self.pick(
            [columns, columns, columns[::-1], columns[1:], ["note", *columns, "a,b"]]
        )
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        sampled_rows = self.random.choices(rows, k=6)
        records = [[row.get(name, "x") for name in header] for row in sampled_rows]
        records[1:4] = [records[1][:-1], [], [*records[3], "surplus"]]
        for record in [header, *records][: self.pick([0, 1, 7, 7, 7, 7])]:
            line_end = self.pick(["\n", "\r\n"])
            csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerow(
                record
            )
        body = (
            buffer.getvalue().rstrip("\r\n") if self.chance(0.3) else buffer.getvalue()
        )
        return self.pick(["", "", "\ufeff", "\n"]) + body

    def landed_files(self, export: dict) -> list[dict]:
        text_by_path = {
            f"drop_{drop}/{spec.file_name}": self.file_text(spec, export[spec.name])
            for drop in range(12)
            for spec in tables.EXPORT_TABLES
            if self.chance(0.9)
        }
        for path in [
            "shop_orders_dataset.csv",
            "notes/readme.txt",
            "a/b/shop_orders_dataset.csv",
        ]:
            text_by_path[path] = "order_id\nstray\n"
        landed_at = datetime(2024, 1, 1)
        return [
            {"file_path": path, "landed_at": landed_at, "file_text": text}
            for path, text in text_by_path.items()
        ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _ExportGenerator(seed)
    table_configs = [
        (tables.CUSTOMERS, 110, generator.customer),
        (tables.GEOLOCATION, 1500, generator.point),
        (tables.ORDER_ITEMS, 600, generator.line),
        (tables.PAYMENTS, 250, generator.payment),
        (tables.REVIEWS, 300, generator.review),
        (tables.ORDERS, 300, generator.order),
        (tables.PRODUCTS, 90, generator.product),
        (tables.SELLERS, 12, generator.seller),
    ]
    export = {
        spec.name: generator.rows(spec, count, factory)
        for spec, count, factory in table_configs
    }
    export[tables.CATEGORY_TRANSLATION.name] = [
        {
            "product_category_name": name,
            "product_category_name_english": f"{name} in English",
        }
        for name in ["toys", "tools", "games", "unused"]
    ]
    return export | {
        "order_updates": generator.updates(),
        "landed_files": generator.landed_files(export),
    }
