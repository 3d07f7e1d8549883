"""Generate a small synthetic dataset that covers the input tables' edge cases.

All text is synthetic, and much of it is deliberately malformed. The data is skewed: one store, one
name, one account and one changed record each make up about a third of their table. Values fall on
every threshold, and every nullable column contains some nulls.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta

from tests.support.tables import sold
from tillwatch.sources.schemas import ROSTER_HEADERS

HOT_STORE = 7
STORE_IDS = [*range(1, 61), -5, 0, 2**62]
FIRST_DAY = date(2023, 1, 10)
DAYS = 392

_NAMES = [
    "-",
    "",
    " ",
    "Shop-1",
    " shop-2 ",
    "caf\u00e9",
    "cafe\u0301",
    "CAF\u00c9",
    "\U0001f600",
    "url_id",
]
_MONTHS = ["2023-02", "2023-06", "2023-11", "2023-12", "2024-01"]
_BAD_MONTHS = [
    "",
    " 2023-11",
    "2023-11\n",
    "2023-13",
    "2023-11-05",
    "2023-02-30",
    "5/11/2023",
    'a,"b"',
]
_BAD_DATES = [
    "",
    "31/02/2023",
    " 1/6/2023",
    "1/6/2023\n",
    "1/6/23",
    "2023-06-01",
    "0/6/2023",
    "\u0661/6/2023",
    "29/2/2024",
    "1/1/0000",
    "1/1/0001",
    "31/12/9999",
    "10/10/1582",
]
_NOTES = [
    "",
    "NULL",
    ' a, "b" ',
    "back\\slash\\",
    "two\r\nlines\n",
    "\r",
    "\ttab",
    '""',
    "#",
    "x" * 30_000,
]
_NUMBER_CELLS = [
    "12.0",
    " 12 ",
    "1,200",
    "#N/A",
    "12.",
    "-0",
    "12.50",
    "9" * 18,
    "9" * 19,
    "7\n",
    "+7",
]
_CHANNELS = ["web", "Web ", "WEB", "direct", "", "  ", "unknown"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def often(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_nulls(self, row: dict, *non_nullable: str) -> dict:
        return {
            k: None if k not in non_nullable and self.often(0.04) else v
            for k, v in row.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def day(self) -> date:
        return FIRST_DAY + timedelta(self.random.randrange(DAYS))

    def store_id(self) -> int:
        return HOT_STORE if self.often(1 / 3) else self.pick(*STORE_IDS, 777)

    def name(self, store_id: int) -> str:
        return self.pick(*_NAMES) if self.often(0.2) else f"shop-{store_id}"

    def onboard_date(self) -> str | None:
        value = self.day()
        valid_text = self.pick(
            f"{value.day}/{value.month}/{value.year}", f"{value:%d/%m/%Y}"
        )
        return self.pick(valid_text, valid_text, None, self.pick(*_BAD_DATES))

    def month(self) -> str:
        return self.pick(*_BAD_MONTHS) if self.often(0.15) else self.pick(*_MONTHS)

    def stores(self) -> list[dict]:
        chain = {store_id: store_id - 1 for store_id in range(21, 46)}
        cycles_and_orphans = {50: 51, 51: 52, 52: 50, 53: 52, 54: 54, 55: 999, 56: 55}
        parents = {
            **chain,
            **cycles_and_orphans,
            **dict.fromkeys(range(8, 20), HOT_STORE),
        }
        return [
            {
                **self.with_nulls(
                    {"url_id": "shop-7" if self.often(0.1) else self.name(store_id)}
                ),
                "store_id": store_id,
                "parent_store_id": parents.get(store_id),
            }
            for store_id in STORE_IDS
        ]

    def entry(self) -> dict:
        store_id = self.store_id()
        return self.with_nulls(
            {
                "period": self.pick(*_MONTHS, " 2024-02", ""),
                "invoice_no": f"INV-{self.random.randrange(300)}",
                "billing_no": "BIL-1",
                "store_id": self.store_id() if self.often(0.15) else store_id,
                "data_channel": self.pick(*_CHANNELS),
                "url_id": self.name(store_id),
                "payment_date": self.month(),
                "note": self.pick(None, *_NOTES),
                "expire_date": self.pick("2024-06-01", "", None),
                "activated_date": "2023-06-01",
                "product_count": self.pick(-1, 0, 5, 6, 2**63 - 1, -(2**63)),
                "onboard_date": self.onboard_date(),
            }
        )

    def roster(self) -> list[dict]:
        return self.with_copies(
            [*(self.entry() for _ in range(160)), {}, {}, {"note": ""}]
        )

    def sale(self, store_id: int, trx_date: date, busy: bool) -> dict:
        typical_count = (
            self.pick(8, 9, 9, 12, 30, 31) if busy else self.pick(0, 1, 4, 8, 9)
        )
        outlier_date = self.pick(
            date.min, date(2001, 1, 1), date(2031, 7, 19), date.max
        )
        load_date = trx_date + timedelta(
            self.pick(*[0] * 12, 1, 1, 2, 7, 8, 40, 366, -1)
        )
        return self.with_nulls(
            {
                "store_id": store_id,
                "trx_date": outlier_date if self.often(0.003) else trx_date,
                "is_paid": self.pick(*[1] * 20, 0, 2),
                "trx_count": (
                    self.pick(-9, -30, 10**6) if self.often(0.02) else typical_count
                ),
                "loaded_at": datetime.combine(
                    load_date, self.pick(time(0), time(2, 30), time(12), time.max)
                ),
            },
            "loaded_at",
        )

    def sales(self) -> list[dict]:
        rows = []
        for store_id in [*STORE_IDS[:50], *STORE_IDS[-3:], 777]:
            activity_state = "shut"
            for trx_date in (FIRST_DAY + timedelta(offset) for offset in range(DAYS)):
                if self.often(0.04):
                    activity_state = self.pick("shut", "slow", "busy", "busy")
                row_count = (
                    20
                    if store_id == HOT_STORE
                    else 0 if activity_state == "shut" else self.pick(1, 1, 1, 1, 2)
                )
                rows += (
                    self.sale(store_id, trx_date, activity_state == "busy")
                    for _ in range(row_count)
                )
        base_row = {
            "store_id": 58,
            "is_paid": 1,
            "trx_count": 9,
            "loaded_at": datetime(2024, 1, 28),
        }
        rows += ({**base_row, "trx_date": date(2024, 1, day)} for day in range(1, 29))
        rows += (
            {**base_row, "loaded_at": loaded_at}
            for loaded_at in (datetime.min, datetime.max)
        )
        rows += sold(2, "2023-06-01", [10**16, 2**53 + 1])
        rows += sold(3, "2023-06-02", [2**54, -(2**54)])
        self.random.shuffle(rows)
        return [{**row, "recap_id": recap_id} for recap_id, row in enumerate(rows)]

    def payments(self) -> list[dict]:
        rows = []
        for invoice_index in range(260):
            store_id = self.store_id()
            boundary_date = self.pick(
                date(2021, 5, 1),
                date(2023, 2, 1),
                date(2023, 10, 31),
                date(2024, 1, 31),
            )
            paid_on = max(
                boundary_date if self.often(0.15) else self.day(),
                FIRST_DAY + timedelta(store_id % 60 * 6 - 60),
            )
            activated_date = paid_on + timedelta(self.pick(0, 0, 1, 30))
            row = {
                "invoice_no": f"INV-{invoice_index}",
                "billing_no": self.pick(
                    "-", "", "shop-3", f"BIL-{store_id}", f"BIL-{store_id + 1}"
                ),
                "store_id": store_id,
                "data_channel": self.pick(*_CHANNELS),
                "paid_on": paid_on,
                "note": self.pick(None, *_NOTES),
                "expire_date": activated_date
                + timedelta(self.pick(-3, 0, 13, 29, 29, 89)),
                "activated_date": activated_date,
                "product_count": self.pick(-1, 5, 6, 40),
                "onboard_date": self.onboard_date(),
            }
            rows.append(self.with_nulls(row, "invoice_no"))
        return self.with_copies(rows)

    def sheets(self) -> list[dict]:
        rows = []
        for sheet_id in range(8):
            columns = self.random.sample(
                list(ROSTER_HEADERS), self.pick(12, 12, 11)
            ) + ["url_id"]
            header = [ROSTER_HEADERS[name] for name in columns]
            sheet_rows = [header, header, [], [None, "", "  "], ["\t"]]
            for _ in range(60 if sheet_id == 0 else 15):
                entry = self.entry()
                if self.often(0.3):
                    entry[self.pick("store_id", "product_count")] = self.pick(
                        *_NUMBER_CELLS
                    )
                cells = [
                    None if entry[name] is None else str(entry[name])
                    for name in columns[:-1]
                ]
                sheet_rows.append(
                    [*cells, "second", "overlong"][: self.pick(5, 12, 13, 14)]
                )
            first_row_no = 2 if sheet_id == 7 else 1
            rows += (
                {"sheet_id": sheet_id, "row_no": row_no, "cells": row_cells}
                for row_no, row_cells in enumerate(sheet_rows, first_row_no)
            )
        self.random.shuffle(rows)
        return rows

    def edits(self) -> list[dict]:
        rows = []
        for edit_id in self.random.sample(range(1_000), 150):
            values = {
                "store_id": self.store_id(),
                "payment_date": self.month(),
                "product_count": self.pick(0, 5, 6),
                "onboard_date": self.onboard_date(),
            }
            rows.append(
                {
                    "edit_id": edit_id,
                    "url_id": None if self.often(0.05) else self.name(self.store_id()),
                    "edited_at": datetime(2024, 2, self.pick(5, 6, 7, 8)),
                    **{
                        name: value
                        for name, value in values.items()
                        if self.often(0.35)
                    },
                }
            )
        return self.with_copies(rows)

    def changes(self) -> list[dict]:
        rows = []
        for change_id in self.random.sample(range(10_000), 600):
            op = self.pick("I", "U", "U", "U", "D", "D", "d")
            sale = self.sale(
                self.store_id(), date(2024, 1, self.pick(20, 21, 22)), busy=True
            )
            if self.often(0.05):
                sale["trx_date"] = date.min
            rows.append(
                {
                    **({} if op == "D" and self.often(0.8) else sale),
                    "change_id": change_id,
                    "recap_id": (
                        1 if self.often(1 / 3) else self.random.randrange(-40, 120)
                    ),
                    "op": op,
                    "changed_at": datetime(2024, 2, self.pick(5, 6, 7, 8, 9)),
                }
            )
        return self.with_copies(rows)

    def trial(self) -> list[dict]:
        return [
            {
                "store_id": store_id,
                "arm": self.pick(*["onboarded", "waiting"] * 4, "Waiting", None),
                "trx_count": self.pick(0, 28, 300, 1_000, -4, None),
            }
            for store_id in [*STORE_IDS, *range(900, 904)]
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "stores": generator.stores(),
        "roster": generator.roster(),
        "sales_daily": generator.sales(),
        "payments": generator.payments(),
        "roster_sheets": generator.sheets(),
        "roster_edits": generator.edits(),
        "sales_changes": generator.changes(),
        "onboarding_trial": generator.trial(),
    }
