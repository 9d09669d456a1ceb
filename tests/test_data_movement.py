"""Test that jobs avoid unnecessary shuffles and writes, even when no table is small enough to broadcast."""

import json
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from remitlake.models import payments as payment_models
from remitlake.operators import sieve
from remitlake.operators.deliveries import route, validate
from remitlake.operators.silver import silver_rows
from remitlake.operators.velocity import with_window_counts
from remitlake.plans import merge
from remitlake.plans.audit_trail import audit_lake
from remitlake.plans.silver import replay_month, write_silver
from remitlake.queries import gold, risk, silver
from remitlake.queries.staging import card_export
from remitlake.reports import velocity
from remitlake.schemas import BRONZE, QUEUE
from remitlake.session import temporary_settings
from remitlake.sources.bronze import restore_bronze
from remitlake.sources.extracts import Extracts
from remitlake.sources.files import Files
from tests import samples
from tests.compare import read_data_files, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(5)
    return samples.write_extracts(
        tmp_path_factory.mktemp("movement"),
        bronze=samples.generate_edge_case_records(rng, 60),
        queue=samples.generate_edge_case_deliveries(rng, 120),
        files=samples.generate_edge_case_files(rng, 10),
        cards=samples.generate_edge_case_cards(rng, 20),
    )


@pytest.fixture
def plans(monkeypatch, spark) -> Iterator[list[str]]:
    """Capture the query plan of every Parquet write, with automatic broadcast joins effectively disabled."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_query_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield captured_plans


def extract_shuffles(*plans: str) -> list[str]:
    """Return the Exchange nodes in formatted plans, including their columns and partitioning keys."""
    return [
        node for plan in plans for node in plan.split("\n\n") if ") Exchange\n" in node
    ]


def shuffles_all_records(*plans: str) -> bool:
    return any(
        "hashpartitioning(xxhash64(transaction_id" in node
        for node in extract_shuffles(*plans)
    )


@pytest.mark.parametrize("words", [sieve.SIEVE_WORDS, 4], ids=["roomy", "full"])
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    monkeypatch, spark, words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    df = spark.range(3_000).selectExpr(
        "nullif(string(id % 2500), '0') AS transaction_id", "id % 2500 < 500 AS twice"
    )
    bloom_filter_df = sieve.build_duplicate_bloom_filter(df)
    unique_rows, candidate_rows = (
        collect_sorted_rows(split_df, "twice")
        for split_df in sieve.split_by_bloom_filter(df, bloom_filter_df)
    )
    assert bloom_filter_df.count() <= words
    assert candidate_rows.count((True,)) == 1_000
    assert len(unique_rows) + len(candidate_rows) == 3_000
    assert (len(unique_rows) == 2_000) == (words > 4)


def test_audit_reports_unexpected_duplicates_without_shuffling_bodies(
    spark, lake, tmp_path, plans
):
    queue = [samples.make_delivery(1, samples.body("lost"))]
    extracts = Extracts(
        spark, samples.write_extracts(tmp_path / "extracts", queue=queue)
    )
    restore_bronze(
        samples.create_df(spark, [samples.record("stray")] * 2, BRONZE), lake.bronze
    )
    Files(spark).make_folder(lake.silver)
    audit = audit_lake(
        extracts.queue(), extracts.cards(), extracts.banks().hint("broadcast"), lake
    )
    mismatches_df = audit.disagreements.selectExpr(
        "layer", "get_json_object(record, '$.transaction_id')", "expected", "stored"
    )
    assert collect_sorted_rows(mismatches_df) == [
        ("bronze", "lost", 1, 0),
        ("bronze", "stray", 0, 2),
        ("silver", "lost", 1, 0),
    ]
    assert not [
        node
        for node in extract_shuffles(*plans)
        if "body#" in node and "REPARTITION_BY_NUM" not in node
    ]


@pytest.fixture
def probes(monkeypatch, spark) -> list[str]:
    """Force time-slice skew detection to run regardless of input size and capture its query plans."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))
    original_is_empty = dataframe_cls.isEmpty
    monkeypatch.setattr(
        dataframe_cls,
        "isEmpty",
        lambda df: captured_plans.append(get_query_plan(df)) or original_is_empty(df),
    )
    monkeypatch.setattr("remitlake.operators.velocity.input_bytes", lambda _: 2**60)
    return captured_plans


def test_skew_detection_does_not_shuffle_sender_ids(spark, probes):
    payments_df = spark.range(100).selectExpr(
        "id", "string(id) AS sender_upi_id", "timestamp_seconds(id) AS at"
    )
    with_window_counts(payments_df, {"seen": 300}, F.col("at"), "id")
    (shuffle,) = extract_shuffles(*probes)
    assert "sender" not in shuffle


def test_routing_unskewed_queue_reads_bodies_once(spark, folder, banks, probes):
    queue_df = Extracts(spark, folder).queue()
    routed_df = route(validate(queue_df, banks), unparsed=queue_df)
    assert probes and not any("body" in plan for plan in probes)
    assert collect_sorted_rows(
        routed_df, "delivery_id", "route"
    ) == collect_sorted_rows(route(validate(queue_df, banks)), "delivery_id", "route")


def test_training_deduplicates_bronze_without_full_shuffle(spark, folder, plans):
    risk.payment_fraud_model(spark, folder)
    assert plans and not shuffles_all_records(*plans)


def test_large_id_lookup_applies_bloom_filter_before_join(spark, lake, plans):
    bronze_df = samples.create_df(spark, map(samples.record, "abc"), BRONZE)
    matched_df = write_silver(bronze_df, lake.silver).rows_with(
        bronze_df.filter("transaction_id < 'c'").select("transaction_id")
    )
    assert "sieve_bits" in get_query_plan(matched_df)
    assert collect_sorted_rows(matched_df, "transaction_id") == [("a",), ("b",)]


def test_multi_file_extract_is_not_repartitioned(spark, folder, tmp_path):
    Extracts(spark, folder).queue().write.parquet(f"{tmp_path}/queue_messages.parquet")
    assert not extract_shuffles(get_query_plan(Extracts(spark, str(tmp_path)).queue()))


def test_staged_card_export_is_compressed(spark, folder):
    with card_export(spark, folder) as path:
        assert {
            str(name).rpartition(".")[2]
            for name in read_data_files(path.removeprefix("file:"))
        } == {"gz"}


def test_replay_applies_bloom_filter_to_silver_before_blocked_id_lookup(
    spark, lake, plans
):
    bronze_df = samples.create_df(
        spark, [samples.record("a"), samples.record("b", amount="0")], BRONZE
    )
    table = write_silver(bronze_df, lake.silver)
    plans.clear()
    replay_month(bronze_df, lake.silver, 2024, 3)
    assert "sieve_bits" in plans[-1]
    assert collect_sorted_rows(table.read(), "transaction_id") == [("a",)]


def test_velocity_shuffles_sender_and_id_once_and_omits_id_from_replicated_rows(spark):
    payments_df = spark.range(2).selectExpr(
        "string(id) AS id", "string(id div 2) AS sender_upi_id", "1199 + id AS second"
    )
    counts_df = with_window_counts(
        payments_df, {"seen": 300}, F.timestamp_seconds("second"), "id"
    )
    plan = get_query_plan(counts_df)
    assert "struct(second, " in plan and "struct(id, " not in plan
    assert "END AS tie#" in plan
    assert collect_sorted_rows(counts_df) == [("0", "0", 1199, 1), ("1", "0", 1200, 2)]


def test_sender_profiles_avoid_shuffling_ids_and_stay_exact_on_hash_collisions(
    monkeypatch, spark
):
    payments_df = silver_rows(
        samples.create_df(spark, map(samples.record, "abcdefg"), BRONZE)
    )
    captured_dfs = []
    original_with_velocity = velocity.with_velocity
    monkeypatch.setattr(
        velocity,
        "with_velocity",
        lambda df, *args: captured_dfs.append(df) or original_with_velocity(df, *args),
    )
    monkeypatch.setattr(F, "hash", F.length)
    assert collect_sorted_rows(
        velocity.sender_profiles(payments_df),
        "transactions",
        "velocity_flags",
        "peak_velocity",
    ) == [(7, 3, 7)]
    assert ("transaction_id", "string") not in captured_dfs[0].dtypes


def test_staged_sender_history_omits_senders_and_keeps_only_ids_to_score(
    monkeypatch, spark, lake
):
    records = [
        samples.record("earlier"),
        samples.record("later", txn_timestamp="2024-10-01T00:00:00"),
    ]
    captured_dfs = []
    original_staged = payment_models.staged
    monkeypatch.setattr(
        payment_models,
        "staged",
        lambda df, label: captured_dfs.append(df) or original_staged(df, label),
    )
    payments_df = silver_rows(samples.create_df(spark, records, BRONZE))
    assert collect_sorted_rows(
        payment_models.train_and_score(payments_df, risk.TRAINING_CUTOFF, lake)
    ) == [("later", False, 0.0)]
    assert "sender_upi_id" not in captured_dfs[0].columns
    assert set(collect_sorted_rows(captured_dfs[0], "transaction_id")) == {
        ("later",),
        (None,),
    }


@pytest.mark.parametrize(
    "broadcast_bytes",
    [merge.MAX_BROADCAST_BYTES, 0],
    ids=["few removed", "many removed"],
)
def test_large_merge_repartitions_retained_rows_only_after_shuffle_join(
    monkeypatch, spark, lake, plans, broadcast_bytes
):
    table = write_silver(
        samples.create_df(spark, map(samples.record, "abc"), BRONZE), lake.silver
    )
    monkeypatch.setattr("remitlake.sources.tables.is_small", lambda _: False)
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", broadcast_bytes)
    plans.clear()
    merge.merge_records(
        samples.create_df(
            spark, [samples.record("a", txn_timestamp="2024-02-01")], BRONZE
        ),
        lake.silver,
    )
    (rewrite_plan,) = [plan for plan in plans if "_upkeep/remainder" in plan]
    assert bool(extract_shuffles(rewrite_plan)) == (broadcast_bytes == 0)
    assert collect_sorted_rows(table.read(), "transaction_id", "partition_month") == [
        ("a", 2),
        ("b", 3),
        ("c", 3),
    ]
