"""Test data builders. All payments, banks and addresses are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from remitlake import schemas

BANKS = [
    {"bank_code": "ALFA", "bank_name": "Alfa Bank", "upi_handle": "@alfa"},
    {"bank_code": "BETA", "bank_name": "Beta Bank", "upi_handle": "@beta"},
    {"bank_code": "007", "bank_name": None, "upi_handle": None},
]
BANK_UPDATES = [
    {
        "bank_code": "ALFA",
        "bank_name": "ALFA Bank",
        "upi_handle": "@alfa",
        "effective_date": date(2024, 12, 5),
    },
    {
        "bank_code": "007",
        "bank_name": None,
        "upi_handle": None,
        "effective_date": date(2024, 4, 1),
    },
    {
        "bank_code": "alfa",
        "bank_name": None,
        "upi_handle": None,
        "effective_date": date(2024, 3, 6),
    },
]
CATEGORIES = [
    {"mcc_code": "0100", "category_name": "Tea Stalls", "merchant_tier": "T1"},
    {"mcc_code": "0200", "category_name": "Kite Shops", "merchant_tier": None},
]

NOON = datetime(2025, 1, 30, 12)
ABSENT = object()

_DEFAULT_PAYMENT_FIELDS = {
    "sender_bank_code": "ALFA",
    "sender_upi_id": "asha@alfa",
    "merchant_upi_id": "chai@beta",
    "merchant_category_code": "0100",
    "merchant_category_name": "Tea Stalls",
    "merchant_tier": "T1",
    "upi_app": "Pebble",
    "status": "success",
    "city": "Northam",
    "device_type": "Phone",
}


def record(transaction_id: str | None, **changes: object) -> dict:
    """Build a Bronze record from valid defaults, overridden by `changes`."""
    defaults = {
        "txn_timestamp": "2024-03-05T10:00:00",
        "amount": "250.00",
        "currency": "INR",
        "is_fraud": False,
    }
    return {
        "transaction_id": transaction_id,
        **_DEFAULT_PAYMENT_FIELDS,
        **defaults,
        "folder_date": date(2024, 3, 5),
        **changes,
    }


def body(transaction_id: object, **changes: object) -> str:
    """Build a live payment's JSON body from valid defaults, overridden by `changes`. `ABSENT` omits a field."""
    defaults = {
        "timestamp": NOON.isoformat(),
        "amount": 250.0,
        "currency": "INR",
        "is_fraud": False,
    }
    fields = {
        "transaction_id": transaction_id,
        **_DEFAULT_PAYMENT_FIELDS,
        **defaults,
        **changes,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ABSENT}
    )


def make_delivery(
    delivery_id: int, text: str, seconds: float = 0, **changes: object
) -> dict:
    """Build a first-attempt queue delivery, received `seconds` after `NOON`."""
    received_at = NOON + timedelta(seconds=seconds)
    envelope = {
        "message_id": delivery_id,
        "receive_count": 1,
        "batch_id": delivery_id // 3,
    }
    timestamps = {
        "sent_at": received_at - timedelta(seconds=1.5),
        "received_at": received_at,
    }
    return {
        "delivery_id": delivery_id,
        **envelope,
        **timestamps,
        "body": text,
        **changes,
    }


def make_card(index: int, **changes: object) -> dict:
    """Build a card export row from valid defaults, overridden by `changes`."""
    numeric_fields = {"time_offset": 3661.0 + index, "amount": 120.5, "class_label": 0}
    components = dict.fromkeys(schemas.CARD_COMPONENTS, 0.5)
    return {
        "original_index": index,
        "transaction_id": f"card-{index}",
        **_DEFAULT_PAYMENT_FIELDS,
        **numeric_fields,
        **components,
        **changes,
    }


def _create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schema, timestamp_utc=False)
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the rows. Missing fields are null and timestamps are UTC."""
    return spark.createDataFrame(_create_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(rows, schema), path)


def write_extracts(
    output_dir: Path,
    bronze: Sequence = (),
    queue: Sequence = (),
    files: Sequence = (),
    cards: Sequence = (),
) -> str:
    """Write the given rows and the sample dimension tables as Parquet extracts and return their directory."""
    for table_name, rows, schema in (
        ("bronze_payments", bronze, schemas.BRONZE),
        ("queue_messages", queue, schemas.QUEUE),
        ("bronze_files", files, schemas.BRONZE_FILES),
        ("card_history", cards, schemas.CARD_HISTORY_SCHEMA),
        ("dim_bank", BANKS, schemas.DIM_BANK_SCHEMA),
        ("dim_bank_next", BANK_UPDATES, schemas.DATED_BANK_SCHEMA),
        ("dim_merchant", CATEGORIES, schemas.DIM_MERCHANT_SCHEMA),
    ):
        write_parquet(output_dir / f"{table_name}.parquet", rows, schema)
    return str(output_dir)


# Synthetic edge cases, including deliberately malformed values.
_EDGE_CASE_TEXTS = [None, "", " ", "alfa", "ALFA ", "007", "a/b=c%2F", "Bhōr", "Bhōr"]
_EDGE_CASE_TEXTS += ['x,"y"\\\n', "\U0001f600", "z" * 300]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "0",
    "-5",
    "0.005",
    "1.005",
    "100",
    "200000",
    "200000.01",
]
_EDGE_CASE_AMOUNTS += [" 64.5 ", "1.5e3", "1,250", "NaN", "1d"]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "TBD",
    "2024-02-30",
    "2024-03-31",
    "2024-12-31 23:59:59",
]
_EDGE_CASE_TIMESTAMPS += ["2024-12-01T00:00:00.5", "2025-03-05T10:00Z"]
_MALFORMED_JSON = [
    '{"transaction_id": "cut',
    "417",
    "null",
    "[{}]",
    '{"amount": NaN}',
    "{} x",
    "{'a': 1}",
    '{"a": 1,}',
]


def generate_edge_case_records(rng: random.Random, count: int) -> list[dict]:
    """Generate Bronze records with low-cardinality IDs and senders, bursts, exact duplicates and invalid values."""
    records = []
    for _ in range(count):
        event_time = datetime(2024, rng.choice([3, 12]), 5, 10) + timedelta(
            seconds=75 * rng.randrange(12)
        )
        row = record(
            f"t{rng.randrange(count * 2 // 3)}",
            txn_timestamp=(
                rng.choice(_EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.2
                else event_time.isoformat()
            ),
            amount=(
                rng.choice(_EDGE_CASE_AMOUNTS)
                if rng.random() < 0.3
                else f"{rng.lognormvariate(6, 2):.2f}"
            ),
            sender_upi_id=f"user{rng.randrange(6)}",
            merchant_upi_id=f"user{rng.randrange(4, 40)}",
            status=rng.choice(["success", "success", "failed"]),
            is_fraud=rng.choice([True, False, False, None]),
            fraud_score=rng.choice(
                [
                    None,
                    0.00005,
                    -0.00015,
                    2.0,
                    2.01,
                    5.0,
                    7.5,
                    float("nan"),
                    float("inf"),
                ]
            ),
            folder_date=date(2024, 3, rng.randrange(1, 9)),
        )
        string_columns = [
            field.name
            for field in schemas.PAYMENT
            if field.dataType == schemas.STRING and field.name != "amount"
        ]
        row |= {
            name: rng.choice(_EDGE_CASE_TEXTS)
            for name in string_columns
            if rng.random() < 0.06
        }
        records += [row] * rng.choice([1, 1, 1, 2])
    return records


def generate_edge_case_body(
    rng: random.Random, num_ids: int, base_time: datetime
) -> str:
    """Generate a queue message body or Bronze line that may be malformed, wrongly typed, late or a duplicate."""
    if rng.random() < 0.08:
        return rng.choice(_MALFORMED_JSON)
    event_time = base_time + timedelta(
        seconds=rng.choice([0, 0, -20, -599, -600, -601, 600, 601, -9_000_000])
    )
    changes = {
        "timestamp": (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else event_time.isoformat()
        ),
        "amount": rng.choice(
            [500, 500.0, 12.345, 19.99, 200000] * 4
            + [0, -1.5, 200000.5, "12", True, None]
        ),
        "sender_upi_id": f"user{rng.randrange(3)}",
        "sender_bank_code": rng.choice(["ALFA", "BETA", "007"]),
        "status": rng.choice(["success", "failed"]),
        "is_fraud": rng.choice([True, False, False, False, None, "true", 1]),
        "client": {"amount_limit": 1.5, "tags": ["a: 1", None]},
    }
    changes |= {
        name: rng.choice([*_EDGE_CASE_TEXTS, ABSENT, 12])
        for name in (*_DEFAULT_PAYMENT_FIELDS, "currency")
        if rng.random() < 0.03
    }
    return body(f"t{rng.randrange(num_ids)}", **changes)


def generate_edge_case_deliveries(rng: random.Random, count: int) -> list[dict]:
    """Generate out-of-order deliveries around midnight, with tied timestamps and IDs uncorrelated with time."""
    deliveries = []
    for delivery_id in range(count):
        seconds = 12 * 3600 + 30 * rng.randrange(-80, 80)
        text = generate_edge_case_body(
            rng, count * 2 // 3, NOON + timedelta(seconds=seconds)
        )
        envelope = {
            "message_id": rng.randrange(count // 2),
            "receive_count": rng.randrange(1, 5),
        }
        deliveries.append(make_delivery(delivery_id, text, seconds, **envelope))
    return deliveries


def generate_edge_case_files(rng: random.Random, count: int) -> list[dict]:
    """Generate Bronze files with mixed line endings, blank lines and some invalid partition paths."""
    partition_dirs = [
        "year=2024/month=03/day=05",
        "year=2025/month=01/day=30",
        "year=2025/month=02/day=30",
        "unsorted",
    ]
    files = []
    for file_index in range(count):
        lines = [
            generate_edge_case_body(
                rng, 150, datetime(2024, rng.choice([2, 3, 7]), 5, 10)
            )
            for _ in range(rng.randrange(5))
        ]
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n \t\n"]) for line in lines
        )
        path = f"bronze/{rng.choice(partition_dirs)}/{file_index}.json"
        files.append(
            {
                "object_path": path,
                "written_at": NOON + timedelta(hours=rng.randrange(9)),
                "file_text": text,
            }
        )
    return files


def generate_edge_case_cards(rng: random.Random, count: int) -> list[dict]:
    """Generate card rows with index gaps, missing values, rounding ties and edge-case strings."""
    cards = []
    for index in rng.sample(range(150_000), count):
        numeric_fields = {
            name: round(rng.gauss(0, 2), 4) for name in schemas.CARD_COMPONENTS[:-1]
        }
        numeric_fields |= {
            "time_offset": rng.uniform(0, 3e7),
            "amount": rng.choice([0.0, 1.005, 2.675, 99.5, 3e5]),
        }
        numeric_fields |= {
            name: rng.choice([None, float("nan"), float("-inf")])
            for name in numeric_fields
            if rng.random() < 0.03
        }
        details = {
            name: rng.choice(_EDGE_CASE_TEXTS)
            for name in schemas.CARD_DETAILS
            if rng.random() < 0.1
        }
        cards.append(
            make_card(
                index,
                class_label=rng.choice([0, 0, 0, 1, 2, None]),
                **numeric_fields,
                **details,
            )
        )
    return cards
