"""Tests for reports on small synthetic payment datasets with manually calculated expected results."""

from datetime import datetime, timedelta

from remitlake.operators.deliveries import validate
from remitlake.operators.silver import silver_rows
from remitlake.plans.gold import publish_metrics
from remitlake.reports.business import monthly_scorecard
from remitlake.reports.queue import reconcile
from remitlake.reports.velocity import detect_bursts
from remitlake.rules import VelocityRule
from remitlake.schemas import BRONZE, QUEUE
from remitlake.sources.gold import GoldTables
from tests.compare import collect_sorted_rows
from tests.samples import body, make_delivery, create_df, record


def test_flagged_payments_a_full_window_apart_form_separate_bursts(spark):
    def make_timestamp(seconds: int) -> datetime:
        return datetime(2024, 3, 5, 10) + timedelta(seconds=seconds)

    # A threshold of two payments per minute flags the payments at 10, 50, 109 and 179 seconds.
    payments = [
        record(
            f"t{seconds}",
            txn_timestamp=make_timestamp(seconds).isoformat(),
            amount="10",
            is_fraud=seconds in (0, 50),
        )
        for seconds in (0, 10, 50, 109, 169, 179)
    ]
    payments[1]["merchant_upi_id"] = "kites@beta"
    bursts_df = detect_bursts(
        silver_rows(create_df(spark, payments, BRONZE)),
        VelocityRule(window_s=60, threshold=2),
    )
    assert sorted(collect_sorted_rows(bursts_df)) == [
        ("asha@alfa", make_timestamp(10), make_timestamp(109), 3, 3, 30.0, 2, 1),
        ("asha@alfa", make_timestamp(179), make_timestamp(179), 1, 2, 10.0, 1, 0),
    ]


def test_scorecard_ranking_skips_null_names_and_breaks_ties_alphabetically(spark, lake):
    payments = [
        record(
            "a",
            amount="900",
            merchant_category_name=None,
            upi_app="Zeta",
            status="failed",
        ),
        record(
            "b",
            amount="50",
            merchant_category_name="Kite Shops",
            upi_app="Zeta",
            is_fraud=True,
        ),
        record("c", amount="30", sender_bank_code="BETA", status="failed"),
        record("d", amount="20", sender_bank_code="BETA", status="failed"),
    ]
    publish_metrics(silver_rows(create_df(spark, payments, BRONZE)), lake.gold)
    assert collect_sorted_rows(monthly_scorecard(GoldTables(spark, lake.gold))) == [
        (2024, 3, 4, 1000.0, 1, 3, "Kite Shops", "Pebble", 50.0, "BETA")
    ]


def test_reconcile_marks_payment_landed_if_any_record_matches_first_valid_delivery(
    spark, banks
):
    bodies = [
        body("landed", amount=0),
        body("landed"),
        body("landed", amount=7),
        body("conflict"),
        body("missing"),
    ]
    queue_df = create_df(
        spark, [make_delivery(i, text, i) for i, text in enumerate(bodies)], QUEUE
    )
    bronze_records = [
        record("landed", amount="1"),
        record("landed", amount="2.5e2"),
        record("never queued"),
    ]
    bronze_records += [record("conflict", sender_bank_code="BETA")]
    assert collect_sorted_rows(
        reconcile(validate(queue_df, banks), create_df(spark, bronze_records, BRONZE))
    ) == [
        ("conflict", 250.0, 1, 1, "conflict"),
        ("landed", 250.0, 2, 2, "landed"),
        ("missing", 250.0, 1, 0, "missing"),
    ]
