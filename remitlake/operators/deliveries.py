"""Validation and routing of payment queue deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake import rules
from remitlake.functions.measures import row_count
from remitlake.functions.values import (
    event_time,
    first_match,
    is_allowed_amount,
    is_true,
)
from remitlake.operators.lookups import with_bank
from remitlake.operators.records import mark_corrupt, parse_payments
from remitlake.operators.velocity import fraud_reason, with_velocity
from remitlake.rules import VELOCITY_RULE, VelocityRule
from remitlake.schemas import ARRIVAL_ORDER, JSON_FIELD_TO_COLUMN

_BODY_COLUMNS = (
    *(JSON_FIELD_TO_COLUMN[field] for field in rules.REQUIRED_FIELDS),
    "merchant_category_name",
    "city",
    "device_type",
    "is_fraud",
)


def validate(deliveries: DataFrame, banks: DataFrame) -> DataFrame:
    """Add the parsed body fields, a validation `outcome` and its `reason`. Supports streaming DataFrames.

    The outcome is `error` if the body is not a JSON object, `invalid` if it fails a rule (the first
    failed rule is the reason), and `valid` otherwise. `amount` is numeric, while `amount_text`
    holds the raw text from the body. `is_fraud` is never null.
    """
    parsed = parse_payments(deliveries, "body", _BODY_COLUMNS).withColumnRenamed(
        "amount", "amount_text"
    )
    amount = F.when(F.col("amount_is_number"), F.col("amount_text").try_cast("double"))
    validated = with_bank(parsed.withColumn("amount", amount), banks).withColumn(
        "reason", _first_validation_error()
    )

    outcome = first_match(
        (F.col("is_corrupt"), "error"),
        (F.col("reason").isNotNull(), "invalid"),
        otherwise="valid",
    )
    exprs = {
        "is_fraud": is_true(F.col("is_fraud")),
        "event_ts": event_time(F.col("txn_timestamp")),
        "outcome": outcome,
    }
    added_cols = [*_BODY_COLUMNS, "amount_text", "event_ts", "outcome", "reason"]
    return validated.withColumns(exprs).select(*deliveries.columns, *added_cols)


def _first_validation_error() -> Column:
    def format_error(message: str, column: str) -> Column:
        return F.concat(F.lit(f"{message}: "), column)

    field_to_column = JSON_FIELD_TO_COLUMN | {"amount": "amount_text"}
    return first_match(
        (F.col("is_corrupt"), "Malformed body"),
        *[
            (F.isnull(field_to_column[field]), f"Missing field: {field}")
            for field in rules.REQUIRED_FIELDS
        ],
        (~F.col("amount_is_number"), "Amount not a number"),
        (
            ~is_allowed_amount(F.col("amount")),
            format_error("Invalid amount", "amount_text"),
        ),
        (~F.col("bank_known"), format_error("Unknown bank", "sender_bank_code")),
        (
            F.col("currency") != rules.CURRENCY,
            format_error("Invalid currency", "currency"),
        ),
    )


def is_valid() -> Column:
    """Return whether a validated delivery passed all rules."""
    return F.col("outcome") == "valid"


def failed_rule_name() -> Column:
    """Return the rejection reason without the offending value. Missing-field reasons keep the field name."""
    reason = F.col("reason")
    return F.when(reason.startswith("Missing field"), reason).otherwise(
        F.substring_index(reason, ":", 1)
    )


def route(
    validated: DataFrame,
    rule: VelocityRule = VELOCITY_RULE,
    unparsed: DataFrame | None = None,
) -> DataFrame:
    """Add `route`, `velocity_count` and `processing_date`, and set `reason` for fraudulent deliveries.

    Valid deliveries are routed to `fraud` or `clean`; the others use their outcome as the route. Velocity
    is based on `received_at` and counts every valid delivery, including redeliveries. Passing the same
    deliveries in raw form as `unparsed` usually avoids parsing their bodies twice.
    """
    times = None if unparsed is None else unparsed.select("received_at")
    counted = with_velocity(
        validated, F.when(is_valid(), F.col("received_at")), "delivery_id", rule, times
    )
    destination = first_match(
        (~is_valid(), F.col("outcome")),
        (F.col("is_velocity") | F.col("is_fraud"), "fraud"),
        otherwise="clean",
    )
    routing_cols = {
        "route": destination,
        "reason": F.when(is_valid(), fraud_reason(rule)).otherwise(F.col("reason")),
        "processing_date": F.to_date("received_at"),
    }
    return counted.withColumns(routing_cols).drop("is_velocity")


def first_valid_deliveries(validated: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each payment's first valid delivery, with its count of valid `deliveries`."""
    first = F.min(F.struct(*ARRIVAL_ORDER, *columns)).alias("first")
    grouped = (
        validated.filter(is_valid())
        .groupBy("transaction_id")
        .agg(first, row_count().alias("deliveries"))
    )
    return grouped.select("transaction_id", "first.*", "deliveries")


def compute_batch_counters(routed: DataFrame) -> DataFrame:
    """Count deliveries by route for each queue batch. Errors do not count as processed."""
    is_routed_to = F.col("route").isin
    return routed.groupBy("batch_id").agg(
        F.count_if(~is_routed_to("error")).alias("processed"),
        F.count_if(is_routed_to("clean")).alias("valid"),
        F.count_if(is_routed_to("fraud")).alias("fraud"),
        F.count_if(is_routed_to("invalid")).alias("invalid"),
        F.count_if(is_routed_to("error")).alias("errors"),
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("ended_at"),
    )


def dead_letters(
    deliveries: DataFrame, max_receive_count: int = rules.MAX_RECEIVE_COUNT
) -> DataFrame:
    """Return one row per message whose body was still not a JSON object on its last allowed attempt."""
    last_attempts = deliveries.filter(F.col("receive_count") >= max_receive_count)
    failures = mark_corrupt(last_attempts, "body").filter("is_corrupt")
    dead_lettered = failures.groupBy("message_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "body")).alias("first")
    )
    attempts = (
        deliveries.join(last_attempts.select("message_id"), "message_id", "left_semi")
        .groupBy("message_id")
        .agg(
            row_count().alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return dead_lettered.join(attempts, "message_id").select(
        "message_id",
        F.col("first.received_at").alias("dead_at"),
        "first.body",
        "deliveries",
        "first_received_at",
    )
