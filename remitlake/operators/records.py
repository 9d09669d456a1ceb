"""Parsing of JSON text into payment records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions import json_text
from remitlake.functions.values import amount_value, is_true
from remitlake.schemas import BRONZE, COLUMN_TO_JSON_FIELD, PAYMENT, build_schema

_FIELD_PARSERS = {
    "original_index": json_text.as_long,
    "is_fraud": json_text.as_boolean,
    "fraud_score": json_text.as_double,
}


def parse_payments(
    df: DataFrame, json_col: str, columns: Sequence[str] = tuple(PAYMENT.names)
) -> DataFrame:
    """Parse the payment `columns` from `json_col` and add them along with `is_corrupt`.

    A value is corrupt unless it is a single, strictly valid JSON object; its payment columns are then
    null. Missing or mistyped fields are null. `amount` keeps its raw text and is accompanied by
    `amount_is_number`.
    """
    schema = build_schema(
        **{COLUMN_TO_JSON_FIELD[name]: PAYMENT[name].dataType for name in columns}
    )
    parsed = json_text.parse_fields(
        df,
        json_col,
        schema,
        "tokens",
        spelled=["amount"] if "amount" in columns else (),
    )
    tokens = F.col("tokens")
    payment_cols = {
        name: _FIELD_PARSERS.get(name, json_text.as_text)(tokens[i])
        for i, name in enumerate(columns)
    }
    if "amount" in columns:
        payment_cols["amount_is_number"] = is_true(
            json_text.is_number(tokens[columns.index("amount")])
        )
    return parsed.withColumns({"is_corrupt": tokens.isNull(), **payment_cols}).drop(
        "tokens"
    )


def mark_corrupt(df: DataFrame, json_col: str) -> DataFrame:
    """Add only `is_corrupt`, which is much cheaper than parsing the fields."""
    return parse_payments(df, json_col, columns=())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the payment columns and `is_corrupt` to the lines of Bronze files."""
    return parse_payments(lines, "line")


def select_well_formed_records(parsed: DataFrame) -> DataFrame:
    """Drop corrupt lines and select the Bronze columns."""
    return parsed.filter(~F.col("is_corrupt")).select(BRONZE.names)


def with_numeric_amount(records: DataFrame) -> DataFrame:
    """Convert `amount` from a string to a number, or to null if it is not numeric."""
    return records.withColumn("amount", amount_value(F.col("amount")))
