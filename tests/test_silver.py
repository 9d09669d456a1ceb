"""Tests for the Silver transformation rules and the build, merge and repair jobs."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from remitlake.functions.values import finite
from remitlake.operators.gold import METRICS, UPI_MARKET_SHARE, shared_subtotals
from remitlake.operators.silver import rejected_records, silver_rows
from remitlake.plans.gold import refresh_gold, silver_to_gold
from remitlake.plans.merge import (
    MAX_BROADCAST_BYTES,
    compact_silver,
    merge_records,
    rebuild_payments,
)
from remitlake.plans.silver import build_silver, build_strict_silver, replay_month
from remitlake.plans.warehouse import load_star
from remitlake.queries.gold import gold_incremental_refresh
from remitlake.reports.consistency import gold_drift, silver_drift
from remitlake.schemas import BRONZE, SILVER
from remitlake.sources.bronze import restore_bronze
from remitlake.sources.gold import GoldTables
from remitlake.sources.silver import MergeLog, SilverTable, restore_partition_bank
from tests import samples
from tests.compare import read_data_files, collect_sorted_rows
from tests.samples import record

COMPARED_COLUMNS = [name for name in SILVER.names if name != "processed_timestamp"]
MARCH = "2024-03-05T10:00:00"
JULY = "2024-07-05T10:00:00"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def stop(*_args, **_options):
    raise SimulatedJobFailure


@pytest.fixture
def bronze(spark):
    return lambda *rows: samples.create_df(spark, rows, BRONZE).withColumn(
        "fraud_score", finite(F.col("fraud_score"))
    )


@pytest.fixture
def build(bronze, lake):
    return lambda *rows: build_silver(bronze(*rows), lake.silver, lake.audit("silver"))


@pytest.fixture
def stored(spark, lake):
    return lambda *columns: collect_sorted_rows(
        restore_partition_bank(
            SilverTable(spark, lake.silver).read(), columns or COMPARED_COLUMNS
        )
    )


def test_amount_buckets_and_limits_have_inclusive_upper_bounds(bronze):
    amounts = ["-1", "0", "100", "100.01", "500", "500.01", "2000", "2000.01"]
    amounts += ["10000", "10000.01", "200000", "200000.01"]
    silver_df = silver_rows(
        bronze(*[record(amount, amount=amount) for amount in amounts])
    )
    assert sorted(
        collect_sorted_rows(silver_df, "amount", "amount_bucket", "is_high_value")
    ) == [
        (100.0, "micro", False),
        (100.01, "small", False),
        (500.0, "small", False),
        (500.01, "medium", False),
        (2000.0, "medium", False),
        (2000.01, "large", False),
        (10000.0, "large", False),
        (10000.01, "high_value", True),
        (200000.0, "high_value", True),
    ]


def test_risk_tiers_have_exclusive_lower_bounds(bronze):
    expected_tiers = {
        None: "low_risk",
        2.0: "low_risk",
        2.01: "medium_risk",
        5.0: "medium_risk",
        5.01: "high_risk",
    }
    silver_df = silver_rows(
        bronze(*[record(str(score), fraud_score=score) for score in expected_tiers])
    )
    assert (
        dict(collect_sorted_rows(silver_df, "fraud_score", "data_quality_flag"))
        == expected_tiers
    )


def test_hour_uses_default_when_timestamp_has_no_t_separator(bronze):
    expected = {"2024-01-01T05:00:00": (5, 1), "2024-01-01 05:00:00": (12, 1)}
    expected |= {"unknown": (12, None), "TBD": (None, None)}
    silver_df = silver_rows(
        bronze(*[record(timestamp, txn_timestamp=timestamp) for timestamp in expected])
    )
    actual = collect_sorted_rows(
        silver_df, "txn_timestamp", "transaction_hour", "partition_month"
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_deduplication_selects_earliest_record_even_if_invalid(bronze):
    bronze_df = bronze(
        record("later copy is bad"),
        record("later copy is bad", txn_timestamp=JULY, amount="0"),
        record("earlier copy is bad", amount="0"),
        record("earlier copy is bad", txn_timestamp=JULY),
        record("undated loses", txn_timestamp="0", amount="1"),
        record("undated loses", amount="2"),
        record("null sorts last", original_index=None, amount="3"),
        record("null sorts last", original_index=9, amount="4"),
    )
    expected = {
        "later copy is bad": 250.0,
        "undated loses": 2.0,
        "null sorts last": 4.0,
    }
    assert (
        dict(collect_sorted_rows(silver_rows(bronze_df), "transaction_id", "amount"))
        == expected
    )


def test_deduplicates_identical_records_across_partitions(bronze):
    duplicates_df = bronze(
        *[record("hot")] * 60, *[record(None)] * 30, *[record("bad", amount="0")] * 9
    ).repartition(7)
    reason_counts_df = (
        rejected_records(duplicates_df).groupBy("transaction_id", "reason").count()
    )
    assert set(collect_sorted_rows(reason_counts_df)) == {
        ("hot", "duplicate", 59),
        (None, "missing_id", 30),
        ("bad", "duplicate", 8),
        ("bad", "amount_not_positive", 1),
    }


def test_rebuild_overwrites_silver_and_appends_to_audit(spark, lake, build, stored):
    build(record("a"), record("gone", txn_timestamp=JULY))
    build(record("a"), record("a"))
    assert stored("transaction_id") == [("a",)]
    assert {str(Path(name).parent) for name in read_data_files(lake.silver)} == {
        "partition_year=2024/partition_month=3/partition_bank=ALFA"
    }
    audit_df = spark.read.parquet(lake.audit("silver"))
    assert collect_sorted_rows(
        audit_df, "records_read", "duplicates_removed", "silver_rows"
    ) == [(2, 0, 2), (2, 1, 1)]


def test_build_rejects_output_path_containing_another_layer(lake, bronze):
    restore_bronze(bronze(record("a")), lake.bronze)
    bronze_files = read_data_files(lake.bronze)
    with pytest.raises(ValueError, match="another folder"):
        build_silver(bronze(record("a")), lake.bronze, lake.audit("silver"))
    assert read_data_files(lake.bronze) == bronze_files


def test_strict_silver_quarantines_with_first_failure_reason(
    spark, lake, bronze, banks
):
    bronze_df = bronze(
        record("fine"),
        record("bank", sender_bank_code="alfa", currency="USD"),
        record("currency", currency=None),
        record("time", txn_timestamp="soon"),
    )
    strict_df = build_strict_silver(
        silver_rows(bronze_df), banks, lake.table("strict"), lake.quarantine("strict")
    )
    assert collect_sorted_rows(strict_df, "transaction_id") == [("fine",)]
    assert dict(
        collect_sorted_rows(
            spark.read.parquet(lake.quarantine("strict")), "transaction_id", "reason"
        )
    ) == {
        "bank": "unknown_bank",
        "currency": "foreign_currency",
        "time": "unreadable_time",
    }


EXISTING_RECORDS = [
    record("untouched", sender_bank_code="BETA"),
    record("moved", txn_timestamp=JULY, sender_bank_code="a/b:c d", upi_app="Lonely"),
    record("removed", txn_timestamp="never", sender_bank_code=""),
    record("blocked", amount="0"),
    record("respelled", amount="9.50"),
    record("tied"),
]
NEW = [
    record("added"),
    record("moved"),
    record("removed", amount="-1"),
    record("blocked", txn_timestamp=JULY),
    record("respelled", amount="9.5"),
    record("tied"),
]
EXPECTED_MERGE_RESULT = {
    "untouched": "existing",
    "tied": "existing",
    "added": "merged",
    "moved": "merged",
    "respelled": "merged",
}


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0], ids=["few ids", "many ids"])
def test_merge_upserts_and_deletes_idempotently(
    monkeypatch, lake, bronze, build, stored, limit
):
    monkeypatch.setattr("remitlake.plans.merge.MAX_BROADCAST_BYTES", limit)
    build(*EXISTING_RECORDS)
    unaffected_files = {
        name: content
        for name, content in read_data_files(lake.silver).items()
        if "BETA" in name
    }
    merge_records(bronze(*NEW), lake.silver)
    assert dict(stored("transaction_id", "origin")) == EXPECTED_MERGE_RESULT
    assert stored() == collect_sorted_rows(
        silver_rows(bronze(*EXISTING_RECORDS, *NEW)), *COMPARED_COLUMNS
    )

    files_after_merge = read_data_files(lake.silver)
    assert unaffected_files.items() < files_after_merge.items()
    merge_records(bronze(*NEW), lake.silver)
    assert read_data_files(lake.silver) == files_after_merge


@pytest.mark.parametrize("step", ["staged", "replace_partitions", "append", "applied"])
def test_interrupted_merge_is_completed_by_next_merge(
    monkeypatch, lake, bronze, build, stored, step
):
    build(*EXISTING_RECORDS)
    original_mark = MergeLog.mark
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        if hasattr(SilverTable, step):
            patch.setattr(SilverTable, step, stop)
        patch.setattr(
            MergeLog,
            "mark",
            lambda log, merge, state: (
                stop() if state == step else original_mark(log, merge, state)
            ),
        )
        merge_records(bronze(*NEW), lake.silver)
    merge_records(bronze(*NEW), lake.silver)
    assert stored("transaction_id", "origin") == sorted(EXPECTED_MERGE_RESULT.items())


def test_small_merge_does_not_read_unrelated_files(spark, lake, bronze, build):
    build(record("a"), record("unrelated", txn_timestamp=JULY))
    merge_records(bronze(record("b")), lake.silver)
    # Corrupt the July partition's file so that any attempt to read it fails.
    next(Path(lake.silver).glob("*/partition_month=7/*/part-*")).write_text(
        "no Parquet"
    )
    merge_records(bronze(record("a", amount="1"), record("b", amount="2")), lake.silver)
    assert collect_sorted_rows(
        SilverTable(spark, lake.silver).read_month(2024, 3), "amount"
    ) == [(1.0,), (2.0,)]


def test_record_rejected_by_merge_blocks_later_duplicates(lake, bronze, build, stored):
    build(record("a"))
    merge_records(bronze(record("b", amount="0")), lake.silver)
    merge_records(bronze(record("b", txn_timestamp=JULY)), lake.silver)
    assert stored("transaction_id") == [("a",)]
    merge_records(bronze(record("b", txn_timestamp="2024-01-01")), lake.silver)
    assert stored("transaction_id", "partition_month") == [("a", 3), ("b", 1)]


def test_rejected_record_blocks_merges_only_while_in_bronze(
    lake, bronze, build, stored
):
    deleted, retained, restored = (
        record(txn_id, amount="0") for txn_id in ("gone", "stays", "returns")
    )
    build(deleted, retained, restored)
    rebuild_payments(bronze(deleted, retained, restored), bronze(retained), lake.silver)
    rebuild_payments(bronze(deleted, restored), bronze(retained, restored), lake.silver)
    merge_records(
        bronze(
            *[
                record(txn_id, txn_timestamp=JULY)
                for txn_id in ("gone", "stays", "returns")
            ]
        ),
        lake.silver,
    )
    assert stored("transaction_id") == [("gone",)]


def test_compaction_combines_small_files_and_recovers_from_failure(
    monkeypatch, spark, lake, bronze, build, stored
):
    build(record("a"), record("apart", sender_bank_code="BETA"))
    merge_records(bronze(record("b")), lake.silver)
    unaffected_files = {
        name: content
        for name, content in read_data_files(lake.silver).items()
        if "BETA" in name
    }
    rows_before = stored(*SILVER.names, "origin")
    assert collect_sorted_rows(compact_silver(spark, lake.silver)) == [
        (2024, 3, "ALFA", 2, 2, 1),
        (2024, 3, "BETA", 1, 1, 1),
    ]
    assert stored(*SILVER.names, "origin") == rows_before
    assert unaffected_files.items() < read_data_files(lake.silver).items()

    merge_records(bronze(record("c")), lake.silver)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(SilverTable, "replace_partitions", stop)
        compact_silver(spark, lake.silver)
    merge_records(bronze(record("d", txn_timestamp=JULY)), lake.silver)
    assert stored("transaction_id") == [("a",), ("apart",), ("b",), ("c",), ("d",)]
    assert len(read_data_files(lake.silver)) == 3


def collect_gold_rows(spark, path: str) -> dict[str, list]:
    return {
        metric.name: collect_sorted_rows(
            GoldTables(spark, path).read(metric).drop("created_at")
        )
        for metric in METRICS
    }


def test_incremental_merges_and_refresh_match_full_build(
    spark, lake, bronze, build, stored, tmp_path
):
    records = samples.generate_edge_case_records(random.Random(9), 150)
    build(*records[::3])
    silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    merge_records(bronze(*records[1::3]), lake.silver)
    merge_records(bronze(*records[2::3]), lake.silver)
    assert stored() == collect_sorted_rows(
        silver_rows(bronze(*records)), *COMPARED_COLUMNS
    )

    refresh_gold(spark, lake.silver, lake.gold)
    silver_to_gold(spark, lake.silver, str(tmp_path / "rebuilt"), lake.audit("gold"))
    assert collect_gold_rows(spark, lake.gold) == collect_gold_rows(
        spark, str(tmp_path / "rebuilt")
    )


def test_refresh_preserves_unaffected_groups_and_recovers_from_failure(
    monkeypatch, spark, lake, bronze, build, tmp_path
):
    build(*EXISTING_RECORDS, record("apart", upi_app="Apart"))
    silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    gold = GoldTables(spark, lake.gold)
    rows_before = collect_sorted_rows(
        gold.read(UPI_MARKET_SHARE).filter("upi_app = 'Apart'")
    )
    merge_records(bronze(*NEW), lake.silver)
    drift_df = gold_drift(SilverTable(spark, lake.silver).read(), gold)
    assert collect_sorted_rows(drift_df.filter("metric_type = 'upi_market_share'")) == [
        ("upi_market_share", 1, 1, 0, 2)
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(GoldTables, "note_seen", stop)
        refresh_gold(spark, lake.silver, lake.gold)
    for output_file in (
        *Path(gold.folder(METRICS[0])).iterdir(),
        *Path(gold.subtotals_path).iterdir(),
    ):
        output_file.unlink()

    refresh_gold(spark, lake.silver, lake.gold)
    assert collect_sorted_rows(
        gold.read(UPI_MARKET_SHARE), "upi_app", "total_transactions"
    ) == [("Apart", 1), ("Pebble", 5)]
    assert (
        collect_sorted_rows(gold.read(UPI_MARKET_SHARE).filter("upi_app = 'Apart'"))
        == rows_before
    )
    silver_to_gold(spark, lake.silver, str(tmp_path / "rebuilt"), lake.audit("gold"))
    assert collect_gold_rows(spark, lake.gold) == collect_gold_rows(
        spark, str(tmp_path / "rebuilt")
    )

    files_after_refresh = read_data_files(lake.gold)
    refresh_gold(spark, lake.silver, lake.gold)
    assert read_data_files(lake.gold) == files_after_refresh


def test_refresh_reflects_rebuild_and_month_replay(
    spark, lake, bronze, build, tmp_path
):
    def refresh_market_share() -> list[tuple]:
        refresh_gold(spark, lake.silver, lake.gold)
        market_share_df = GoldTables(spark, lake.gold).read(UPI_MARKET_SHARE)
        return collect_sorted_rows(
            market_share_df,
            "partition_month",
            "upi_app",
            "total_transactions",
            "created_at",
        )

    build(record("a"))
    silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    build(record("a"), record("b"), record("stale", txn_timestamp=JULY, upi_app="Gone"))
    march_row, july_row = refresh_market_share()
    assert (march_row[:3], july_row[:3]) == ((3, "Pebble", 2), (7, "Gone", 1))

    replay_month(
        bronze(record("lost", txn_timestamp=JULY, is_fraud=True)), lake.silver, 2024, 7
    )
    march_row_after_replay, july_row = refresh_market_share()
    assert (march_row_after_replay, july_row[:3]) == (march_row, (7, "Pebble", 1))
    silver_to_gold(spark, lake.silver, str(tmp_path / "rebuilt"), lake.audit("gold"))
    assert collect_gold_rows(spark, lake.gold) == collect_gold_rows(
        spark, str(tmp_path / "rebuilt")
    )


def test_interrupted_build_blocks_merge_and_refresh(
    monkeypatch, spark, lake, bronze, build
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(MergeLog, "note_build", stop)
        build(record("a"), record("blocked", amount="0"))
    with pytest.raises(RuntimeError, match="run it again"):
        merge_records(bronze(record("blocked", txn_timestamp=JULY)), lake.silver)
    with pytest.raises(RuntimeError, match="run it again"):
        refresh_gold(spark, lake.silver, lake.gold)


def test_interrupted_merge_blocks_refresh_and_cannot_revert_replay(
    monkeypatch, spark, lake, bronze, build, stored
):
    existing = record("a")
    earlier = record("a", txn_timestamp="2024-01-01")
    build(existing)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(SilverTable, "append", stop)
        merge_records(bronze(earlier), lake.silver)
    with pytest.raises(RuntimeError, match="merge"):
        refresh_gold(spark, lake.silver, lake.gold)
    with pytest.raises(RuntimeError, match="merge"):
        silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    replay_month(bronze(existing, earlier, record("lost")), lake.silver, 2024, 3)
    compact_silver(spark, lake.silver)
    assert stored("transaction_id", "partition_month") == [("a", 1), ("lost", 3)]


def test_replay_leaves_other_months_unchanged(lake, bronze, build, stored):
    other_month_records = [
        record("march"),
        record("earlier elsewhere"),
        record("august", txn_timestamp="2024-08-01"),
    ]
    backfill_records = [
        record(
            "lost",
            txn_timestamp="2024-07-31T23:59:59.999999",
            folder_date=date(2024, 1, 1),
        ),
        record("earlier elsewhere", txn_timestamp=JULY),
        record("later elsewhere", txn_timestamp="2024-07-01"),
        record("later elsewhere", txn_timestamp="2024-08-01"),
    ]
    build(
        *other_month_records,
        record("stale", txn_timestamp=JULY, sender_bank_code="BETA")
    )
    unaffected_files = {
        name: content
        for name, content in read_data_files(lake.silver).items()
        if "month=7" not in name
    }
    for _ in range(2):
        replay_month(
            bronze(*other_month_records, *backfill_records), lake.silver, 2024, 7
        )
        assert stored() == collect_sorted_rows(
            silver_rows(bronze(*other_month_records, *backfill_records)),
            *COMPARED_COLUMNS
        )
    assert unaffected_files.items() < read_data_files(lake.silver).items()


def test_replay_persists_blocking_records_and_never_duplicates_payments(
    lake, bronze, build, stored
):
    later = record("moved", txn_timestamp=JULY)
    earlier = record("moved")
    invalid = record("x", amount="0")
    build(later)
    with pytest.raises(RuntimeError, match="2024-07"):
        replay_month(bronze(later, earlier, invalid), lake.silver, 2024, 3)
    for month in (7, 3):
        replay_month(bronze(later, earlier, invalid), lake.silver, 2024, month)
    merge_records(bronze(record("x", txn_timestamp=JULY)), lake.silver)
    assert stored("transaction_id", "partition_month") == [("moved", 3)]


def test_refresh_query_reads_and_updates_only_changed_months(
    monkeypatch, spark, lake, tmp_path
):
    def spy_shared_subtotals(silver_df):
        months_read.append(
            collect_sorted_rows(silver_df.select("partition_month").distinct())
        )
        return shared_subtotals(silver_df)

    months_read = []
    incoming_file = {
        "object_path": "x.json",
        "written_at": samples.NOON,
        "file_text": samples.body("new", timestamp=JULY),
    }
    records = [record("march"), record("july", txn_timestamp=JULY)]
    extracts_dir = samples.write_extracts(
        tmp_path / "extracts", bronze=records, files=[incoming_file]
    )
    monkeypatch.setattr("remitlake.queries.gold.new_lake", lambda _: lake)
    monkeypatch.setattr("remitlake.plans.gold.shared_subtotals", spy_shared_subtotals)

    assert collect_sorted_rows(
        gold_incremental_refresh(spark, extracts_dir),
        "partition_month",
        "total_transactions",
    ) == [(3, 1), (7, 2)]
    assert months_read == [[(3,), (7,)], [(7,)]]
    created_at_by_month = dict(
        collect_sorted_rows(
            GoldTables(spark, lake.gold).read(UPI_MARKET_SHARE),
            "partition_month",
            "created_at",
        )
    )
    assert created_at_by_month[3] < created_at_by_month[7]


def test_drift_is_reported_for_changed_month_until_replayed(spark, lake, bronze, build):
    def collect_drift() -> list[tuple]:
        drift_df = silver_drift(bronze_df, SilverTable(spark, lake.silver).read())
        return collect_sorted_rows(
            drift_df, "partition_month", "stored_rows", "expected_rows", "is_current"
        )

    build(
        record("same"),
        record("shifted", txn_timestamp=JULY, city="x", device_type=None),
    )
    changed_record = record("shifted", txn_timestamp=JULY, city=None, device_type="x")
    bronze_df = bronze(
        record("same"),
        record("same"),
        changed_record,
        record("undated", txn_timestamp="soon"),
    )
    assert collect_drift() == [(3, 1, 1, True), (7, 1, 1, False), (None, 0, 1, False)]
    replay_month(bronze_df, lake.silver, 2024, 7)
    assert collect_drift()[:2] == [(3, 1, 1, True), (7, 1, 1, True)]


def test_read_month_prunes_other_partitions(spark, lake, build):
    build(record("march"), record("july", txn_timestamp=JULY))
    table = SilverTable(spark, lake.silver)
    assert all(
        "partition_month=7/" in path for path in table.read_month(2024, 7).inputFiles()
    )
    assert collect_sorted_rows(
        table.read_month(2024, 7), "transaction_id", "partition_month"
    ) == [("july", 7)]
    assert table.read_month(2024, 8).isEmpty()


def test_each_fact_joins_to_exactly_one_row_per_dimension(
    lake, bronze, banks, categories
):
    unmatched_record = record(
        "odd", sender_bank_code="NEW", merchant_category_code=None, txn_timestamp="soon"
    )
    star = load_star(
        silver_rows(bronze(record("plain"), unmatched_record)),
        banks,
        categories,
        lake.warehouse,
    )
    assert collect_sorted_rows(
        star.joined(), "transaction_id", "bank_is_inferred", "category_name", "weekday"
    ) == [
        ("odd", True, None, None),
        ("plain", False, "Tea Stalls", "Tuesday"),
    ]
    key_dfs = (
        star.dim_bank.select("bank_key"),
        star.dim_merchant.select("merchant_key"),
        star.dim_date.select("date_key"),
    )
    assert [(df.count(), df.distinct().count()) for df in key_dfs] == [
        (4, 4),
        (3, 3),
        (367, 367),
    ]
