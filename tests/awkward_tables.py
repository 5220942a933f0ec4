"""Small edge-case tables with ties, missing values and malformed records. All data is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from tests.support import write_table
from tillwise import schemas

CUSTOMERS = [None, "", " ", "Zoë", "zoë", "￮", "\U0001f600", 'A, "B"', "x" * 2000]
REGIONS = [
    *["North"] * 3,
    "north",
    "Süd ",
    "_x",
    "A/B=c",
    "{[*?]}",
    "007",
    "%2F",
    "",
    None,
]
CATEGORIES = [
    "Toys",
    "Toys",
    "toys",
    "Books",
    "Books",
    "Café",
    "Café",
    "a.b",
    "",
    None,
]
PAYMENTS = [*["credit_card"] * 3, "cash", "cash", "CASH", "invoice", "", None]
EDGE_CASE_PRICES = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -2.675,
    1.005,
    0.145,
    2500.0,
]
EDGE_CASE_TIMESTAMPS = [
    *(None, "", " ", "clock not set", "2025-02-30 10:00:00", "2025-01-01 25:00:00"),
    *(
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00Z",
        " 2025-01-01 10:00:00",
        "2025-01-01",
    ),
    *("2025-01-01 10:00:00\n", "2025-03-09 02:30:00", "2024-11-03 01:30:00"),
]


def generate_ledger_rows(num_rows=700, seed=1):
    """Generate skewed ledger rows: one customer has a third, and February 2025 has none."""
    rng = random.Random(seed)
    days = [datetime(2024, 6, 1) + timedelta(days=day) for day in range(0, 420, 5)]
    days = [day for day in days if (day.year, day.month) != (2025, 2)]
    rows = []
    for index in range(num_rows):
        row = (
            dict(rng.choice(rows))
            if rows and rng.random() < 0.08
            else _random_purchase(rng, days)
        )
        rows.append(row | {"id": 2**33 + 7 * index})
    for row in rows[:12]:
        row.update(category="Voucher", unit_price=0.1, quantity=1)
    rows[12].update(category="Single", region="Lonely")
    rows[13].update(
        category="Unpriced", region="Unpriced", unit_price=None, customer="Unpriced"
    )
    rows[14].update(customer="Undated", timestamp=None)
    rng.shuffle(rows)
    return rows


def generate_feed_rows(ledger_rows, num_messages=300, seed=2):
    """Generate a change feed with duplicate and out-of-order messages.

    An id can be updated several times, including after it has been voided.
    """
    rng = random.Random(seed)
    days = [datetime(2025, 7, 30) + timedelta(days=day) for day in range(4)]
    ids = (
        [row["id"] for row in ledger_rows[:60]]
        + [2**34 + index for index in range(90)]
        + [-5]
    )
    messages = []
    for index in range(num_messages):
        change_type = rng.choice(["new", "new", "new", "correct", "void", "NEW"])
        sent_at = rng.choice(days) + timedelta(
            hours=36, microseconds=rng.choice([0, 0, 1])
        )
        envelope = {
            "change_id": 3 * index,
            "sent_at": sent_at,
            "change_type": change_type,
        }
        payload = {} if change_type == "void" else _random_purchase(rng, days)
        messages.append(envelope | payload | {"id": rng.choice(ids)})
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def generate_till_lines(ledger_rows, seed=3):
    rng = random.Random(seed)
    corruptions = [
        *(
            lambda text: text[: len(text) // 2],
            lambda text: text + ",extra",
            lambda _: "",
        ),
        *(lambda _: None, lambda text: "n/a" + text, lambda text: "99999999999" + text),
    ]
    texts = []
    for row in rng.sample(ledger_rows, min(len(ledger_rows), 200)):
        overrides = rng.choice(
            [{}, {}, {}, {"quantity": 77}, {"transaction_id": "unknown"}]
        )
        buffer = io.StringIO()
        values = [(row | overrides)[name] for name in schemas.LEDGER_COLUMNS]
        csv.writer(buffer, lineterminator="").writerow(values)
        text = buffer.getvalue()
        texts.append(rng.choice(corruptions)(text) if rng.random() < 0.15 else text)
    lines = [
        (f"file{index % 7}", 1 + index // 7, text) for index, text in enumerate(texts)
    ]
    lines.append(("header only", 1, ",".join(schemas.LEDGER_COLUMNS)))
    return [
        dict(zip(schemas.TILL_LINES_SCHEMA.names, (n, *line)))
        for n, line in enumerate(lines)
    ]


def generate_review_rows(ledger_rows, seed=4):
    rng = random.Random(seed)
    ids = [row["id"] for row in ledger_rows[:250]] + [1, 2]
    return [
        {
            "review_id": index,
            "id": rng.choice(ids),
            "reviewed_at": datetime(2025, 8, rng.randint(1, 2)),
            "is_faulty": rng.choice([0, 0, 1, None, 7]),
        }
        for index in range(500)
    ]


def generate_rule_rows(seed=5):
    rng = random.Random(seed)
    bound_columns = [
        name
        for name in schemas.SEGMENT_RULES_SCHEMA.names
        if name[:4] in ("min_", "max_")
    ]
    return [
        {
            "rule_id": 50 - index,
            "rule_set": rng.choice(["a", "A", ""]),
            "segment": f"S{index}",
        }
        | {name: rng.choice([None] * 8 + [0, 1, 2, 3, 4, 9]) for name in bound_columns}
        | {"priority": rng.randint(-1, 2)}
        for index in range(14)
    ]


def generate_warehouse_tables():
    """Generate warehouse tables with orphaned foreign keys and out-of-range amounts."""
    order_date = datetime(2025, 3, 9, 2, 30)
    line_items = [
        *[(1, 1, 1, 1, 2.9, 1.005)] * 2,
        (1, 1, None, None, -2.9, float("nan")),
        (2, 2, 1, 1, 3e9, 5.0),
        (2, 2, 1, 2, float("nan"), 5.0),
        (5, 1, 1, 1, 2147483647.5, 0.01),
        *[
            (order_key, part_key, 1, 1, 1.0, 1.0)
            for order_key, part_key in [(3, 1), (4, 1), (9, 1), (1, None)]
        ],
    ]
    return {
        "region": ("r_regionkey integer, r_name string", [(0, "EAST")]),
        "nation": ("n_nationkey integer, n_regionkey integer", [(0, 0), (1, 9)]),
        "customer": (
            "c_custkey long, c_name string, c_nationkey integer",
            [(1, "Ada", 0), (2, None, 0), (3, "Lost", 1)],
        ),
        "part": ("p_partkey long, p_type string", [(1, "SMALL"), (2, None)]),
        "orders": (
            "o_orderkey long, o_custkey long, o_orderstatus string, o_orderdate timestamp_ntz",
            [
                (1, 1, "O", order_date),
                (2, 2, "o", None),
                (3, 3, "F", order_date),
                (4, None, "P", order_date),
            ]
            + [(5, 1, None, order_date)],
        ),
        "lineitem": (
            "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber integer, "
            "l_quantity double, l_extendedprice double",
            line_items,
        ),
    }


def write_all_tables(data_dir, empty=False):
    ledger_rows = generate_ledger_rows()
    tables = {
        "retail_transactions": (ledger_rows, schemas.LEDGER_SCHEMA),
        "transaction_feed": (generate_feed_rows(ledger_rows), schemas.FEED_SCHEMA),
        "till_export_lines": (
            generate_till_lines(ledger_rows),
            schemas.TILL_LINES_SCHEMA,
        ),
        "anomaly_reviews": (generate_review_rows(ledger_rows), schemas.REVIEWS_SCHEMA),
        "segment_rules": (generate_rule_rows(), schemas.SEGMENT_RULES_SCHEMA),
    }
    for name, (schema_ddl, rows) in generate_warehouse_tables().items():
        schema = StructType()
        for field in schema_ddl.split(", "):
            schema.add(*field.split())
        tables[name] = ([dict(zip(schema.names, row)) for row in rows], schema)
    for name, (rows, schema) in tables.items():
        write_table(data_dir, name, [] if empty else rows, schema)
    return str(data_dir)


def _random_purchase(rng, days):
    is_shared_till = rng.random() < 1 / 3
    day = rng.choice(days[-3:] if is_shared_till and rng.random() < 0.5 else days)
    offset_seconds = rng.choice([0, 0, 299, 300, 600, 2400, 4201, 43199])
    customer_name = (
        rng.choice(CUSTOMERS) if rng.random() < 0.3 else f"Customer {rng.randrange(60)}"
    )
    return {
        "transaction_id": rng.choice(
            [None, "", "shared", *[f"R{rng.randrange(900)}"] * 9]
        ),
        "customer": "Shared Till" if is_shared_till else customer_name,
        "region": rng.choice(REGIONS),
        "category": rng.choice(CATEGORIES),
        "unit_price": rng.choice(
            [5.0, 5.0, rng.choice(EDGE_CASE_PRICES), *[_random_price(rng)] * 3]
        ),
        "quantity": rng.choice([1] * 10 + [2, 3, 4, 7, 0, -1, None]),
        "timestamp": (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else str(day + timedelta(hours=12, seconds=offset_seconds))
        ),
        "payment_method": rng.choice(PAYMENTS),
    }


def _random_price(rng):
    return round(rng.lognormvariate(3, 1.2), rng.choice([2, 3]))
