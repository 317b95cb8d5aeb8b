"""A small shop dataset of edge cases: hot keys, duplicates, ties, nulls and malformed text.

All names, addresses, phone numbers and malformed JSON here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronkit.functions.statuses import STATUS_BUCKETS
from patronkit.sources.schemas import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "order_details": "id bigint, project_id bigint, project_slug string",
    "project_categories": "project_id bigint, category_id bigint",
    "categories": "id bigint, slug string",
    "promoters": "id bigint, username string, usernames array<string>",
    "crm_users": (
        "profile_key string, user_id string, name string, email string, phone string, "
        "custom_attributes struct<guest_id: string, purchase_times: bigint>, tags array<string>"
    ),
}

STATUSES = [
    *STATUS_BUCKETS,
    "pending",
    "pending",
    "paid",
    "paid",
    "drawing",
    "PAID",
    "",
    None,
]
SLUGS = [None, "", " ", "jazz", "JAZZ", "jazz ", "a,b", "🎭", "ｖｉｐ", "007", "x/y=z"]
NAMES = [None, "", " ", "Ann", "ann", "Bo", "李", "Éva"]
LOGINS = [
    None,
    "",
    "null",
    "{}",
    '["wechat"]',
    '{"wechat":"cut',
    '{"wechat":1}{"qq":1}',
    '{"wechat":"w","qq":0.0}',
    '{"wechat":{},"qq":"false","a.b":[]}',
    '{"WeChat":true,"qq":null,"":"0"}',
    '{"old":{"wechat":"w"},"qq":""}',
]
PURCHASE_TIMES = [3, 0, -2.9, " -7x", "1e3", ".5", "+08", "", True, None, [1], "9" * 30]
MALFORMED_LINES = [
    None,
    "",
    "  ",
    "null",
    "[]",
    '{"user_id":"5"',
    '{"user_id":"5"} trailing',
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet, leaving omitted ones empty. Requires an active SparkSession."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseShopGenerator(Random):
    """Generate skewed test tables in which about a third of the rows share one hot key."""

    def tables(self) -> dict[str, list[tuple]]:
        entries = [self.entry(entry_id) for entry_id in range(1, 301)]
        changes = [self.change(change_id) for change_id in range(1, 601)]
        receipts = [self.receipt(receipt_id, entries) for receipt_id in range(1, 501)]
        crm_keys = [
            f"{prefix}{n}" for prefix in ("uid", "gid") for n in range(-3, 150, 2)
        ]
        tables = {
            "shop_customers": [self.customer(7 * n - 1200) for n in range(450)]
            + self.chain(40),
            "shop_orders": [self.order(order_id) for order_id in range(1, 1501)],
            "order_details": self.details(),
            "project_categories": [
                (self.maybe(self.randint(1, 90)), self.maybe(self.randint(1, 14)))
                for _ in range(150)
            ],
            "categories": list(enumerate([*SLUGS, "jazz"], 1)),
            "promoters": [
                (1, "Web", None),
                (2, "WEB", ["Web", "App", None, "App"]),
                (3, "Ésö, Ltd", []),
                (4, None, None),
                (5, "", None),
            ],
            "order_changes": changes + self.choices(changes, k=50) + [changes[0]] * 300,
            "profile_feed": [(n, self.moment(), self.line()) for n in range(1, 401)],
            "crm_users": [self.record(key) for key in crm_keys],
            "outbox_entries": entries,
            "delivery_receipts": receipts
            + self.choices(receipts, k=50)
            + [receipts[0]] * 250,
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def hot(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def buyer_ids(self) -> tuple:
        account_id = self.hot(
            1, self.choice([None, None, 0, *[self.randint(-2, 130)] * 3])
        )
        guest_id = self.hot(7, self.choice([None, 0, *[self.randint(-5, 160)] * 2]))
        return account_id, guest_id

    def moment(self) -> datetime:
        """Return a coarse timestamp, so ties and exact half-hour, hour and week gaps are common."""
        day = self.choice([0, 7, 8, 40, 120, 181, 244, 250, 334])
        offset = timedelta(
            minutes=30 * self.randint(0, 9), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2024, 1, 31) + timedelta(days=day) + offset

    def email(self) -> str | None:
        mailbox = "".join(self.choices("abé🎭", k=self.randint(2, 4)))
        variants = [
            f"{mailbox}@x.example",
            f" {mailbox.upper()}@X.example ",
            mailbox,
            "",
            None,
        ]
        return self.hot("none@x.example", self.choices(variants, [6, 2, 1, 1, 1])[0])

    def phone(self) -> str | None:
        number = self.randint(100, 500)
        return self.hot(
            "000", self.choice([f"0555{number}", f"(0555) {number}", "none", "", None])
        )

    def customer(self, seq: int) -> tuple:
        contact = (self.choice(NAMES), self.choice(NAMES), self.email(), self.phone())
        return (
            seq,
            *self.buyer_ids(),
            *self.hot(("Box", None, "none@x.example", ""), contact),
            self.choice(LOGINS),
            self.maybe(self.moment()),
            self.choice([None, "", "en", "unknown", "zh-CN"]),
            self.choice([None, 'said "no"\r\n\\ twice']),
        )

    def chain(self, length: int) -> list[tuple]:
        """Generate a chain of accounts linked by guest IDs and by alternating emails and phones."""
        return [
            (10**12 * n + offset, 1000 + n, 1000 + n + offset, "Chain", None)
            + (f"link{n // 2}@x.example", f"0777{(n + 1) // 2}", None, None, None, None)
            for n in range(1, length + 1)
            for offset in (0, 1)
        ]

    def order(self, order_id: int) -> tuple:
        cents = self.choice([0, -1290, *[self.randint(1, 50_000)] * 6])
        return (
            order_id,
            *self.buyer_ids(),
            self.choice(STATUSES),
            self.choice([None, self.moment()]),
            self.hot(1, self.choice([None, 0, 2, 3, 4, 5, 99])),
            self.maybe(Decimal(10**18 - 1 if order_id == 77 else cents).scaleb(-2)),
            self.maybe(self.moment()),
        )

    def details(self) -> list[tuple]:
        def make_detail(order_id: int, project_id: int) -> tuple:
            slug = self.choice([f"show-{project_id}"] * 3 + [self.choice(SLUGS)])
            return self.maybe(order_id), self.maybe(project_id), slug

        regular_rows = [
            make_detail(self.randint(1, 1600), self.hot(1, self.randint(2, 100)))
            for _ in range(2500)
        ]
        bulk_order_rows = [
            make_detail(order_id, project_id)
            for order_id in (5, 6, 7)
            for project_id in range(1, 96)
        ]
        return regular_rows + bulk_order_rows + [(9, 2, "show-2")] * 1400

    def change(self, change_id: int) -> tuple:
        op = self.choice(["insert", "update", "update", "delete"])
        order = self.order(self.hot(3, self.randint(1400, 1550)))
        values = (order[0], *[None] * 7) if op == "delete" else order
        return change_id, op, self.moment(), *values

    def line(self) -> str | None:
        if self.random() < 0.1:
            return self.choice(MALFORMED_LINES)
        numeric_id = self.randint(0, 150)
        attributes = {
            "guest_id": self.choice(["7", 7, "", None]),
            "purchase_times": self.choice(PURCHASE_TIMES),
        }
        user_id = self.choice(
            [numeric_id, str(numeric_id), f"px{numeric_id}", "", 2.0, None]
        )
        fields = {
            "user_id": self.hot("1", user_id),
            "name": self.choice([*NAMES, 5]),
            "email": self.email(),
            "phone": self.choice([self.phone(), {"home": "1"}]),
            "custom_attributes": self.choice([attributes] * 5 + [None, "text"]),
            "extra": [1, {"user_id": "9"}],
        }
        payload = {name: value for name, value in fields.items() if self.random() < 0.9}
        return json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )

    def record(self, key: str) -> tuple:
        attributes = {
            "guest_id": self.maybe("7"),
            "purchase_times": self.choice([None, 0, 2, 5]),
        }
        tags = self.maybe(self.choices([*SLUGS, "show-1"], k=self.randint(0, 5)))
        user_id = key[3:] if key.startswith("uid") else None
        contact = (self.choice(NAMES), self.email(), self.phone())
        return key, user_id, *contact, self.maybe(attributes), tags

    def entry(self, entry_id: int) -> tuple:
        key = self.hot(
            "uid1", self.choice([f"uid{self.randint(2, 170)}"] * 9 + ["gidx"])
        )
        payload = self.choice(
            ['{"name":"Ann","email":"a@x.example"}', self.line() or "{"]
        )
        return (
            entry_id,
            key,
            payload,
            sha256(payload.encode()).hexdigest(),
            self.moment(),
        )

    def receipt(self, receipt_id: int, entries: list[tuple]) -> tuple:
        _, key, _, payload_hash, staged_at = self.choice(entries)
        return (
            receipt_id,
            key,
            self.choice([payload_hash] * 19 + ["stray"]),
            self.randint(1, 7),
            self.choice([True, False, False, None]),
            self.choice(
                [None, "", " Rate Limited ", "rate limited", "timeout", "unknown"]
            ),
            staged_at + timedelta(minutes=self.choice([-15, 0, 15, 60, 61])),
        )
