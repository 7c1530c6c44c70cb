"""Small synthetic tables of edge-case rows, some of them deliberately malformed.

The data satisfies only the constraints the warehouse relies on: types, required columns and unique keys.
Key columns are skewed, with one hot value covering about a third of the rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.building import make_calendar, customer, location, product

# Dates on and around the boundaries of load periods, trend periods and the calendar.
_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2025-05-17 2022-12-31 2023-01-01 2023-05-30 2023-05-31 2023-12-31 2024-01-01 2024-02-29 2024-05-30"
        " 2024-05-31 2024-07-04 2024-11-29 2024-11-30 2025-01-31 2025-02-27 2025-02-28 2025-03-01 2025-03-02"
        " 2025-03-03 2025-03-31 2025-04-26 2025-04-29 2025-04-30 2025-05-03 2025-05-04 2025-05-31 2025-06-01"
    ).split()
]
_DAYS_NOT_IN_CALENDAR = (date(2024, 7, 4), date(2024, 8, 31))
_TEXTS = [
    "Zoë",
    "zoe",
    "ZOË ",
    " Zoë",
    "Ünal",
    "",
    " ",
    'a "quoted", \\ text\nin two lines',
    "ケイト",
    None,
]
_AMOUNTS = [
    "10.00",
    "0.00",
    "-7.50",
    "0.01",
    "0.36",
    "0.40",
    "110.00",
    "100.00",
    "4999.99",
    "20000.00",
]
# Synthetic JSON metadata; the last few values are deliberately malformed.
_METADATA = [
    '{"tier": "premium", "tags": ["eco", "Eco", "eco", 7, null, ["x"]], "features": [1, null, [2, 3]]}',
    '{\n "tier": ["basic", "premium"], "tags": "\\u00e9dition", "features": {"a": 1, "b": {"c": 2}}}',
    '{"t\\u0069er": "pr\\u0065mium", "t\\u0061gs": [], "features": []}',
    '{"tier": "Premium", "tags": null, "features": null}',
    '{"tier": {"name": "premium"}, "tags": {"a": "eco"}, "features": "one"}',
    '{"inner": {"tier": "premium", "tags": ["eco"]}, "Tags": ["eco"], "features": {}}',
    '{"tier": [["premium"]], "tags": ["size 12\\"", "two words", "a\\/b"], "features": false}',
    '[{"tier": "premium", "tags": ["eco"]}]',
    '{"tier": "premium", "tags": ["eco"]} and more',
    '{"tier": "premium", "tags": ["ec',
    '"tags"',
    "",
    None,
]
_WORDS = (
    "Smartphone-ready smartphóne smartphones smartphone_app 5G 5g, x5G refurbished WIRELESS wireless"
    " café Café travel speaker router naïve мобильный"
).split()


class _EdgeCaseRandom(Random):
    def one_of(self, *options):
        return self.choice(options)

    def hot(self, options: Sequence):
        """Return the first option a third of the time, otherwise choose uniformly from all options."""
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def rarely(self, default, *outliers):
        return self.choice(outliers) if self.random() < 0.06 else default

    def respelled(self, text: str) -> str:
        accented = text[0] + "́" + text[1:]
        return self.one_of(text, text, text, text.swapcase(), text + "  ", accented)

    def delivered_id(self, prefix: str, count: int) -> str | None:
        base_id = f"{prefix}{self.hot(range(1, count + 1))}"
        return self.rarely(
            self.respelled(base_id), None, "", " " + base_id, base_id + " " * 100
        )

    def day_key(self) -> int:
        return self.rarely(
            int(f"{self.hot(_DAYS):%Y%m%d}"), 0, -5, 20240231, 99999999999
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _EdgeCaseRandom(seed)
    return {
        "dim_date": [
            day for day in make_calendar() if day["date"] not in _DAYS_NOT_IN_CALENDAR
        ],
        "dim_location": [
            location(key, region=rng.one_of("East", "east", None))
            for key in range(1, 8)
        ],
        "dim_product": [_random_product(rng, key) for key in range(1, 31)],
        "dim_customer": _random_customers(rng),
        "fact_sales": [
            _random_sale(rng, key) for key in rng.sample(range(1, 601), 600)
        ],
        "fact_inventory": _random_inventory_snapshots(rng),
        "stg_sales_raw": [
            _random_staged_sale(rng, seq) for seq in rng.sample(range(-50, 2000), 500)
        ],
        "stg_inventory_raw": _add_duplicates(
            rng, [_random_stock_count(rng, seq) for seq in range(200)]
        ),
        "stg_web_events": _add_duplicates(
            rng, [_random_web_event(rng, seq) for seq in range(900)]
        ),
        "stg_customer_changes": [
            _random_customer_change(rng, seq) for seq in rng.sample(range(1000), 240)
        ],
        "stg_product_updates": [
            _random_product_update(rng, seq) for seq in rng.sample(range(1000), 90)
        ],
        "stg_new_products": [_random_new_product(rng, seq) for seq in range(60)],
        "stg_new_locations": [_random_new_location(rng, seq) for seq in range(30)],
        "employees": _random_employees(rng),
    }


def _add_duplicates(rng: _EdgeCaseRandom, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_product(rng: _EdgeCaseRandom, key: int) -> dict:
    return product(
        key,
        name=rng.choice(_WORDS),
        description=rng.rarely(" ".join(rng.choices(_WORDS, k=4)), None),
        category=rng.hot(["Toys", "toys", "Home", "all", None]),
        unit_cost=(
            "6.00"
            if key == 1
            else rng.one_of("6.00", "0.33", "0.00", "99999999.99", None)
        ),
        unit_price=rng.one_of("6.00", "0.00", None),
        is_active=rng.one_of(True, True, False, None),
        discontinue_date=rng.one_of(None, None, "2025-05-31", "2025-06-01"),
        metadata=_METADATA[key % len(_METADATA)],
    )


def _random_customer_attributes(rng: _EdgeCaseRandom) -> dict:
    sparse_fields = {
        name: rng.one_of(None, None, None, *_TEXTS[:5]) for name in ("city", "state")
    }
    return sparse_fields | {
        "name": rng.rarely("Zoë", *_TEXTS[:-1]),
        "segment": rng.hot(_TEXTS[::-1]),
    }


def _random_customers(rng: _EdgeCaseRandom) -> list[dict]:
    rows, versions = [], {}
    for key in range(1, 151):
        customer_number = rng.hot(range(1, 61))
        versions[customer_number] = versions.get(customer_number, 0) + rng.rarely(1, 2)
        rows.append(
            customer(
                key,
                rng.rarely(f"C{customer_number}", f"c{customer_number} "),
                **_random_customer_attributes(rng),
                email=rng.one_of(
                    "none@shop.example",
                    rng.respelled(f"m{rng.randrange(70)}@shop.example"),
                ),
                phone=rng.one_of(None, " ", f"555-01{rng.randrange(40):02}"),
                country=rng.one_of(None, "Utopia", "Erewhon"),
                lifetime_value=rng.one_of(None, "5000.00", "50000.00", *_AMOUNTS),
                effective_date=rng.choice(_DAYS),
                expiry_date=rng.hot([None, date(9999, 12, 31), *_DAYS]),
                is_current=rng.one_of(True, True, True, False, None),
                version=rng.rarely(versions[customer_number], None),
            )
        )
    return rows


def _random_sale(rng: _EdgeCaseRandom, key: int) -> dict:
    return {
        "sales_key": key,
        "transaction_id": rng.respelled(f"T{key}"),
        "date_key": rng.day_key(),
        "customer_key": rng.hot(range(1, 156)),
        "product_key": rng.hot(range(1, 33)),
        "location_key": rng.hot([1, 2, 3, 4, 5, 99]),
        "quantity": rng.rarely(rng.randint(1, 4), 0, -3, 2**31 - 1),
        "unit_price": rng.choice(_AMOUNTS),
        "discount_amount": rng.one_of(None, "1.25"),
        "total_amount": rng.rarely(
            rng.hot(_AMOUNTS), "9999999999.99", "-9999999999.99"
        ),
        "cost_amount": rng.one_of("6.00", "6.00", None),
        "profit_amount": rng.one_of("4.00", "4.00", None),
        "order_number": rng.rarely(
            rng.respelled(f"O{rng.hot(range(1, 70))}"), None, ""
        ),
        "created_at": rng.one_of(
            "2025-04-30T23:59:59.999999Z", "2025-05-01T00:00:00Z", None
        ),
    }


def _random_staged_sale(rng: _EdgeCaseRandom, seq: int) -> dict:
    order_date = rng.rarely(rng.hot(_DAYS), None)
    valid_row = {
        "ingest_seq": seq,
        "transaction_id": rng.respelled(f"T{rng.hot(range(540, 700))}"),
        "order_date": order_date,
        "customer_id": rng.delivered_id("C", 62),
        "product_id": "P1",
        "location_id": rng.delivered_id("L", 7),
        "quantity": rng.randint(1, 2),
        "unit_price": rng.one_of("0.00", "99999999.99"),
        "total_amount": rng.hot(_AMOUNTS),
        "order_number": rng.one_of(None, "o1", "é" * 100),
        "payment_method": rng.choice(_TEXTS),
    }
    # Keep March rows valid so that one strict load succeeds.
    if order_date and order_date.month == 3:
        return valid_row
    return valid_row | {
        "transaction_id": rng.rarely(valid_row["transaction_id"], None, "", "T" * 101),
        "product_id": rng.delivered_id("P", 31),
        "quantity": rng.rarely(valid_row["quantity"], None, 0, -1, 101, 2**31 - 1),
        "unit_price": rng.rarely(
            valid_row["unit_price"], None, "-0.01", "100000000.00"
        ),
        "tax_amount": rng.rarely(None, "-100000000.00", "0.50"),
        "total_amount": rng.rarely(
            valid_row["total_amount"], None, "10000000000.00", "-9999999999.99"
        ),
        "payment_method": rng.rarely(valid_row["payment_method"], "x" * 51),
    }


def _random_inventory_snapshots(rng: _EdgeCaseRandom) -> list[dict]:
    date_keys = [
        20250531,
        20250530,
        20250517,
        20250430,
        20250426,
        20250131,
        20240704,
        7,
    ]
    snapshot_keys = {
        (rng.hot(date_keys), rng.hot([1, 2, 3, 4, 5, 77]), rng.hot([1, 2, 3, 99]))
        for _ in range(300)
    }
    return [
        {
            "inventory_key": key,
            "snapshot_date_key": date_key,
            "product_key": product_key,
            "location_key": location_key,
        }
        | _random_stock_measures(rng)
        for key, (date_key, product_key, location_key) in enumerate(
            sorted(snapshot_keys)
        )
    ]


def _random_stock_measures(rng: _EdgeCaseRandom) -> dict:
    return {
        "quantity_on_hand": rng.rarely(rng.randint(-2, 7), 2**31 - 1, 9 - 2**31),
        "quantity_reserved": rng.one_of(0, 1, 4, None),
        "reorder_point": rng.one_of(0, 3, None),
        "reorder_quantity": rng.one_of(20, None),
        "unit_cost": rng.one_of("0.33", "6.00", None),
    }


def _random_stock_count(rng: _EdgeCaseRandom, seq: int) -> dict:
    measures = _random_stock_measures(rng)
    return measures | {
        "ingest_seq": seq,
        "snapshot_date": rng.one_of(
            "2025-05-31", "2025-04-30", "2025-04-29", "2024-07-04", None
        ),
        "product_id": rng.delivered_id("P", 6),
        "location_id": rng.delivered_id("L", 3),
        "quantity_on_hand": rng.one_of(
            *[measures["quantity_on_hand"]] * 8, None, -(2**31)
        ),
        "unit_cost": rng.one_of(measures["unit_cost"], "99999999.99"),
    }


def _random_web_event(rng: _EdgeCaseRandom, seq: int) -> dict:
    start = datetime(2024, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    event_time = start + timedelta(
        days=rng.one_of(0, 14, 28, 30, 61), microseconds=rng.randrange(2)
    )
    outlier_times = datetime(1969, 12, 31, 23, 30, tzinfo=UTC), datetime(
        2099, 1, 1, tzinfo=UTC
    )
    metadata = {
        "campaign": rng.one_of(
            "spring", "Spring", "", 7, None, None, None, {"name": "spring"}
        )
    }
    metadata["order_number"] = rng.rarely(rng.respelled(f"O{rng.randrange(80)}"), 7)
    invalid_metadata = (
        '{"campaign": "spr',
        '{"campaign": "spring"} x',
        "",
        '["campaign"]',
        "null",
        None,
    )
    return {
        "ingest_seq": seq,
        "event_id": rng.delivered_id("E", 3000),
        "customer_id": rng.delivered_id("C", 62),
        "event_type": rng.rarely(
            rng.one_of("page_view", "add_to_cart", "checkout", "purchase"),
            None,
            "Purchase",
        ),
        "page_url": rng.rarely(
            rng.hot(["/a", "/a?x#y", "/a#y?x", "/A", "?", None]), "/" * 500, "/" * 501
        ),
        "session_id": rng.rarely(f"s{rng.hot(range(50))}", None, "S0"),
        "device_type": rng.one_of("mobile", "desktop", None),
        "duration_seconds": rng.one_of(None, -1, 0, 30, 2**31 - 1),
        "scroll_depth_percent": rng.one_of(None, -1, 0, 100, 101),
        "event_metadata": rng.one_of(
            *[json.dumps(metadata | {"product_id": f"p{seq % 5}"})] * 20,
            *invalid_metadata,
        ),
        "event_timestamp": rng.rarely(event_time, None, *outlier_times),
    }


def _random_customer_change(rng: _EdgeCaseRandom, seq: int) -> dict:
    row = {
        "ingest_seq": seq,
        "customer_id": rng.delivered_id("C", 75),
        **_random_customer_attributes(rng),
    }
    return row | {
        "name": rng.rarely(row["name"], None),
        "city": rng.rarely(row["city"], "é" * 100, "x" * 101),
    }


def _random_product_update(rng: _EdgeCaseRandom, seq: int) -> dict:
    return {
        "ingest_seq": seq,
        "product_id": rng.delivered_id("P", 32),
        "unit_cost": rng.one_of(None, None, "6.00", "7.00"),
        "is_active": rng.one_of(None, None, True, False),
        "discontinue_date": rng.one_of(None, None, "2025-05-31", "2025-06-01"),
    }


def _random_new_product(rng: _EdgeCaseRandom, seq: int) -> dict:
    row = {
        "ingest_seq": seq,
        "product_id": rng.delivered_id("P", 60),
        "sku": rng.rarely("S", None),
    }
    return row | {
        "name": rng.choice([*_TEXTS, "n" * 301]),
        "unit_price": rng.one_of("1.00", None, "100000000.00"),
    }


def _random_new_location(rng: _EdgeCaseRandom, seq: int) -> dict:
    row = {
        "ingest_seq": seq,
        "location_id": rng.delivered_id("L", 20),
        "location_name": rng.choice(_TEXTS),
    }
    return row | {"latitude": rng.one_of("99.5", None, "-100")}


def _random_employees(rng: _EdgeCaseRandom) -> list[dict]:
    managers = {0: None, 1: None, 2: 999, 3: 3, 4: 5, 5: 6, 6: 4}
    managers |= {emp_id: emp_id - 1 if emp_id > 7 else 0 for emp_id in range(7, 47)}
    managers |= {emp_id: rng.hot(range(emp_id)) for emp_id in range(47, 140)}
    managers |= {-1: 4, -2: -1, -3: 2}
    return [
        {"id": emp_id, "name": rng.choice(_TEXTS), "manager_id": mgr_id}
        for emp_id, mgr_id in managers.items()
    ]
