"""Tests for outage detection: consecutive hours with failures significantly above a bank's baseline rate."""

from datetime import timedelta

from remitlake.reports.queue import bank_outages
from remitlake.streaming.monitors import BANK_FAILURES_SCHEMA
from tests import samples
from tests.compare import collect_sorted_rows


def hour(
    bank_code: str, hour_offset: int, payment_count: int, failed_count: int
) -> dict:
    metrics = {
        "payments": payment_count,
        "failed_count": failed_count,
        "failed_amount_inr": 10.0 * failed_count,
    }
    return {
        "sender_bank_code": bank_code,
        "hour_start": samples.NOON + timedelta(hours=hour_offset),
        **metrics,
    }


def test_groups_consecutive_outage_hours_and_ignores_statistical_noise(spark):
    baseline_hours = [hour("ALFA", -hours_ago, 1_000, 50) for hours_ago in range(1, 20)]
    outage_hours = [
        hour("ALFA", 0, 100, 60),
        hour("ALFA", 1, 20, 20),
        hour("ALFA", 3, 100, 40),
    ]
    non_outage_hours = [
        hour("ALFA", 4, 2, 2),
        hour("ALFA", 5, 1_000, 0),
        hour("never", 0, 50, 0),
        hour("always", 0, 50, 50),
    ]
    outages_df = bank_outages(
        samples.create_df(
            spark,
            [*baseline_hours, *outage_hours, *non_outage_hours],
            BANK_FAILURES_SCHEMA,
        )
    )
    actual = collect_sorted_rows(
        outages_df,
        "sender_bank_code",
        "started_at",
        "ended_at",
        "failure_rate_pct",
        "failed_amount_inr",
    )
    assert [
        (bank_code, start.hour, end.hour, *metrics)
        for bank_code, start, end, *metrics in actual
    ] == [
        ("ALFA", 12, 14, 66.667, 800.0),
        ("ALFA", 15, 16, 40.0, 400.0),
    ]
