"""Explicit schemas for the inputs and layers. No job infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema by extending `base` with `columns`. An overridden column keeps its position."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# A raw payment from either producer. The amount stays a string because producers may send arbitrary values.
# Column order matters: it is the tie-breaking order for deduplication.
PAYMENT = build_schema(
    transaction_id=STRING,
    original_index=LONG,
    txn_timestamp=STRING,
    sender_bank_code=STRING,
    sender_bank_name=STRING,
    sender_upi_id=STRING,
    merchant_upi_id=STRING,
    merchant_category_code=STRING,
    merchant_category_name=STRING,
    merchant_tier=STRING,
    amount=STRING,
    currency=STRING,
    upi_app=STRING,
    status=STRING,
    failure_reason=STRING,
    city=STRING,
    device_type=STRING,
    is_fraud=BOOLEAN,
    fraud_score=DOUBLE,
    data_source=STRING,
)

# Maps each payment column to its source JSON field.
COLUMN_TO_JSON_FIELD = {name: name for name in PAYMENT.names} | {
    "txn_timestamp": "timestamp"
}
JSON_FIELD_TO_COLUMN = {field: name for name, field in COLUMN_TO_JSON_FIELD.items()}

BRONZE = build_schema(PAYMENT, folder_date=DATE)
BRONZE_PARTITIONS = ("year", "month", "day")

SILVER = build_schema(
    BRONZE,
    amount=DOUBLE,
    processed_timestamp=TIMESTAMP,
    event_ts=TIMESTAMP,
    transaction_date=DATE,
    transaction_hour=INT,
    is_high_value=BOOLEAN,
    amount_bucket=STRING,
    data_quality_flag=STRING,
    partition_year=INT,
    partition_month=INT,
    partition_bank=STRING,
)
SILVER_PARTITIONS = ("partition_year", "partition_month", "partition_bank")

# Stored Silver also keeps the raw amount string, for comparison with duplicates that arrive later,
# and whether a row comes from the last full build ("existing") or from a merge ("merged").
STORED_SILVER = build_schema(SILVER, amount_text=STRING, origin=STRING)

QUEUE = build_schema(
    delivery_id=LONG,
    message_id=LONG,
    receive_count=INT,
    batch_id=LONG,
    sent_at=TIMESTAMP,
    received_at=TIMESTAMP,
    transaction_type=STRING,
    body=STRING,
)

# Sort keys that put queue deliveries in arrival order.
ARRIVAL_ORDER = ("received_at", "delivery_id")

BRONZE_FILES = build_schema(object_path=STRING, written_at=TIMESTAMP, file_text=STRING)

CARD_COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
CARD_DETAILS = (
    "transaction_id",
    "sender_bank_code",
    "sender_upi_id",
    "merchant_upi_id",
    "merchant_category_code",
    "merchant_category_name",
    "merchant_tier",
    "upi_app",
    "status",
    "city",
    "device_type",
)
CARD_HISTORY_SCHEMA = build_schema(
    original_index=LONG,
    time_offset=DOUBLE,
    **dict.fromkeys(CARD_COMPONENTS, DOUBLE),
    amount=DOUBLE,
    class_label=INT,
    **dict.fromkeys(CARD_DETAILS, STRING),
)

DIM_BANK_SCHEMA = build_schema(bank_code=STRING, bank_name=STRING, upi_handle=STRING)
DATED_BANK_SCHEMA = build_schema(DIM_BANK_SCHEMA, effective_date=DATE)
DIM_MERCHANT_SCHEMA = build_schema(
    mcc_code=STRING, category_name=STRING, merchant_tier=STRING
)
