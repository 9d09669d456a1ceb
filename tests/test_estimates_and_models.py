"""Test that approximate aggregates stay within their error bounds and that models generalize to held-out payments."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitlake.models import cards as card_models
from remitlake.models import payments as payment_models
from remitlake.models.classifier import Features, FraudModel, compute_roc_auc
from remitlake.models.segments import sender_segments
from remitlake.operators.cards import to_card_payments
from remitlake.operators.silver import silver_rows
from remitlake.queries import risk
from remitlake.queries.common_sql import SILVER
from remitlake.queries.queue_sql import FIRST_DELIVERIES
from remitlake.reports import estimates
from remitlake.schemas import BRONZE, CARD_HISTORY_SCHEMA, QUEUE
from remitlake.sources.extracts import Extracts
from remitlake.sources.queue import read_queue_stream
from remitlake.streaming.scoring import read_scores, start_scoring
from tests import samples
from tests.compare import roc_auc, collect_sorted_rows, run_sql
from tests.samples import body, make_card, make_delivery, record


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def folder(request, tmp_path_factory, extracts_folder) -> str:
    if request.param == "usual":
        return extracts_folder
    count = 300 if request.param == "awkward" else 0
    rng = random.Random(13)
    rows_by_extract = {
        "bronze": samples.generate_edge_case_records(rng, count),
        "cards": samples.generate_edge_case_cards(rng, count),
    }
    return samples.write_extracts(
        tmp_path_factory.mktemp("extracts"), **rows_by_extract
    )


def query_silver(folder: str, columns: str) -> list[tuple]:
    return run_sql(f"WITH {SILVER} SELECT {columns} FROM silver", folder)[1]


def is_within_tolerance(estimate: int, senders: set, tolerance: float) -> bool:
    exact_count = len(senders - {None})
    return abs(estimate - exact_count) <= (
        max(2, tolerance * exact_count) if exact_count else 0
    )


def test_monthly_sender_estimates_are_within_five_percent(spark, folder):
    senders_by_group = defaultdict(list)
    for *group, sender in query_silver(
        folder, "upi_app, partition_year, partition_month, sender_upi_id"
    ):
        senders_by_group[tuple(group)].append(sender)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(risk.approx_unique_senders(spark, folder))
    }
    counts = {group: count for group, (count, _) in actual.items()}
    assert counts == {
        group: len(senders) for group, senders in senders_by_group.items()
    }
    assert all(
        is_within_tolerance(actual[group][1], set(senders), 0.05)
        for group, senders in senders_by_group.items()
    )


def test_rolling_sender_estimates_count_distinct_senders(spark, folder):
    daily_senders = defaultdict(set)
    for app, day, sender in query_silver(
        folder, "upi_app, transaction_date, sender_upi_id"
    ):
        daily_senders[app, day].add(sender)
    actual = collect_sorted_rows(risk.approx_sender_rollup(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(
        (app, day) for app, day in daily_senders if day
    )
    for app, day, _, estimate_1d, estimate_30d in actual:
        senders_30d = set().union(
            *(
                daily_senders.get((app, day - timedelta(days_ago)), ())
                for days_ago in range(30)
            )
        )
        assert is_within_tolerance(
            estimate_1d, daily_senders[app, day], 0.06
        ) and is_within_tolerance(estimate_30d, senders_30d, 0.06)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_category = defaultdict(list)
    for category, amount in query_silver(folder, "merchant_category_name, amount"):
        amounts_by_category[category].append(amount)
    actual = collect_sorted_rows(risk.approx_amount_quantiles(spark, folder))
    assert len(actual) == len(amounts_by_category)
    for category, count, min_amount, *quantiles, max_amount in actual:
        sorted_amounts = sorted(amounts_by_category[category])
        assert (count, min_amount, max_amount) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_amounts, value) + 1
            max_rank = bisect_right(sorted_amounts, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_accounts_above_one_percent(spark, folder):
    actual = collect_sorted_rows(risk.approx_heavy_accounts(spark, folder))
    for side in ("sender", "merchant"):
        query = f"SELECT {side}_upi_id AS id, count(*) FROM bronze_payments WHERE id NOT NULL GROUP BY 1"
        exact_counts = dict(run_sql(query, folder)[1])
        total, heavy_hitters = sum(exact_counts.values()), {
            row[1]: row[2:] for row in actual if row[0] == side
        }
        assert {
            account for account, count in exact_counts.items() if count >= 0.01 * total
        } <= heavy_hitters.keys()
        for account, (estimate, side_records) in heavy_hitters.items():
            assert (
                exact_counts[account] >= 0.008 * total
                and abs(estimate - exact_counts[account]) <= 0.001 * total + 1
            )
            assert side_records == total


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    id_col = F.col("id")
    sender_col = (
        F.when(id_col % 100 == 1, "")
        .when(id_col % 3 == 0, "hot")
        .otherwise(id_col.cast("string"))
    )
    payments_df = spark.range(600_000, numPartitions=40).select(
        sender_col.alias("sender_upi_id"),
        id_col.cast("string").alias("merchant_upi_id"),
        F.lit("app").alias("upi_app"),
    )
    heavy_hitters = {
        row.upi_id: row.approx_records
        for row in estimates.heavy_hitter_accounts(payments_df).collect()
    }
    assert heavy_hitters == {
        "hot": pytest.approx(198_000, abs=600),
        "": pytest.approx(6_000, abs=600),
    }
    partition_columns = dict.fromkeys(["partition_year", "partition_month"], F.lit(1))
    monthly_df = estimates.monthly_senders(payments_df.withColumns(partition_columns))
    assert monthly_df.first().approx_senders == pytest.approx(396_002, rel=0.03)


def test_segments_are_compact_and_consistent_with_nearest_centroid(spark, folder):
    rows = collect_sorted_rows(risk.sender_segments(spark, folder))
    senders = {sender for (sender,) in query_silver(folder, "sender_upi_id")} - {None}
    assert Counter(row[0] for row in rows) == Counter(senders)
    features = np.array(
        [
            (math.log(count), math.log(mean), failure_rate, high_value_rate)
            for _, count, mean, failure_rate, high_value_rate, _ in rows
        ]
    )
    segments = np.array([row[-1] for row in rows])
    assert set(segments) <= set(range(5))
    if len(np.unique(features, axis=0)) >= 50:
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            squared_distances[np.arange(len(features)), segments].sum()
            <= 0.5 * (features**2).sum()
        )
        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


def test_senders_with_identical_features_share_a_segment(spark):
    silver_df = silver_rows(
        samples.create_df(
            spark, [record(name, sender_upi_id=name) for name in "abc"], BRONZE
        )
    )
    assert collect_sorted_rows(sender_segments(silver_df), "segment") == [(0,)] * 3


def test_top_one_percent_of_card_anomaly_scores_is_flagged_for_review(spark, folder):
    labels = dict(
        collect_sorted_rows(
            to_card_payments(Extracts(spark, folder).cards()),
            "original_index",
            "is_fraud",
        )
    )
    ranked_rows = sorted(
        collect_sorted_rows(risk.card_anomaly_scores(spark, folder)),
        key=lambda row: (-row[1], row[0]),
    )
    assert sorted(row[0] for row in ranked_rows) == sorted(labels) and all(
        math.isfinite(row[1]) for row in ranked_rows
    )
    assert [row[2] for row in ranked_rows] == [
        rank < math.ceil(len(ranked_rows) / 100) for rank in range(len(ranked_rows))
    ]
    if 50 <= sum(labels.values()) < len(labels) / 10:
        assert roc_auc((labels[index], score) for index, score, _ in ranked_rows) >= 0.8


def test_card_model_outperforms_single_component_baseline(
    monkeypatch, spark, lake, extracts_folder
):
    monkeypatch.setattr(risk, "new_lake", lambda _: lake)
    cards_df = Extracts(spark, extracts_folder).cards()
    predictions = collect_sorted_rows(risk.card_fraud_model(spark, extracts_folder))
    baseline_scores = dict(
        collect_sorted_rows(
            to_card_payments(cards_df).filter("txn_timestamp >= '2024-10'"),
            "original_index",
            "fraud_score",
        )
    )
    assert sorted(row[0] for row in predictions) == sorted(baseline_scores)
    auc_by_score = {
        "fraud_probability": roc_auc(row[1:] for row in predictions),
        "fraud_score": roc_auc(
            (label, baseline_scores[index]) for index, label, _ in predictions
        ),
    }
    assert auc_by_score["fraud_probability"] >= max(0.85, auc_by_score["fraud_score"])
    assert dict(
        collect_sorted_rows(
            spark.read.parquet(lake.audit("card_fraud_model")), "score", "roc_auc"
        )
    ) == pytest.approx(auc_by_score)


@pytest.mark.parametrize(("labels", "share"), [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_card_model_predicts_base_rate_when_a_class_is_missing(
    spark, lake, labels, share
):
    cards = [
        make_card(index, class_label=label) for index, label in enumerate(labels)
    ] + [make_card(9, time_offset=3e7, v2=None)]
    predictions_df = card_models.train_and_score(
        samples.create_df(spark, cards, CARD_HISTORY_SCHEMA), risk.TRAINING_CUTOFF, lake
    )
    assert collect_sorted_rows(predictions_df) == [(9, False, share)]


def test_payment_model_generalizes_without_data_leakage(spark, lake, extracts_folder):
    silver_df = silver_rows(Extracts(spark, extracts_folder).bronze())
    predictions = collect_sorted_rows(
        payment_models.train_and_score(silver_df, risk.TRAINING_CUTOFF, lake)
    )
    assert len(predictions) == silver_df.filter("event_ts >= '2024-10-01'").count()
    assert roc_auc(row[1:] for row in predictions) >= 0.8

    is_holdout = F.col("event_ts") >= "2024-10-01"
    masked_df = silver_df.filter("event_ts < '2024-12-01'").withColumn(
        "is_fraud", F.col("is_fraud") & ~is_holdout
    )
    masked_predictions_df = payment_models.train_and_score(
        masked_df.drop("fraud_score", "status"), risk.TRAINING_CUTOFF, lake
    )
    original_probabilities = {
        transaction_id: probability for transaction_id, _, probability in predictions
    }
    assert all(
        row[2] == pytest.approx(original_probabilities[row[0]], abs=1e-6)
        for row in collect_sorted_rows(masked_predictions_df)
    )


def test_stream_scores_each_payment_once_and_meets_auc_threshold(
    spark, extracts_folder
):
    predictions = collect_sorted_rows(risk.stream_fraud_scoring(spark, extracts_folder))
    assert sorted(row[0] for row in predictions) == sorted(
        row[0] for row in run_sql(FIRST_DELIVERIES, extracts_folder)[1]
    )
    assert roc_auc(row[1:] for row in predictions) >= 0.75


def test_stream_scoring_resumes_with_original_model_version(
    spark, banks, lake, tmp_path
):
    def train_model(fraud_device: str) -> None:
        devices = enumerate("xy" * 9)
        rows = [
            record(f"{device}{n}", device_type=device, is_fraud=device == fraud_device)
            for n, device in devices
        ]
        payment_models.train_live_model(
            silver_rows(samples.create_df(spark, rows, BRONZE)), lake.model("live")
        )

    def score_delivery(delivery_id: int, **changes: object) -> None:
        rows = [
            make_delivery(delivery_id, body(f"t{delivery_id}", **changes), delivery_id)
        ]
        samples.write_parquet(
            tmp_path / "queue" / f"{delivery_id}.parquet", rows, QUEUE
        )
        deliveries_df = read_queue_stream(spark, str(tmp_path / "queue"))
        start_scoring(deliveries_df, banks, lake.model("live"), lake).awaitTermination()

    train_model("x")
    score_delivery(0, device_type="x")
    train_model("y")
    score_delivery(1, device_type="x", is_fraud=True)
    score_delivery(2, device_type=None, city="never seen", timestamp="?")
    initial_score, resumed_score, unseen_category_score = (
        probability
        for _, _, probability in collect_sorted_rows(read_scores(spark, lake))
    )
    assert initial_score == resumed_score > unseen_category_score > 0


def test_model_save_preserves_existing_files_and_load_skips_incomplete_versions(
    spark, tmp_path
):
    def train_and_save(is_fraud: bool) -> None:
        FraudModel.train(
            payment_df.withColumn("is_fraud", F.lit(is_fraud)), Features({"size": "id"})
        ).save(spark, model_path)

    def load_and_score(version: int | None = None) -> float:
        return (
            FraudModel.load(spark, model_path, version)
            .score(payment_df)
            .first()
            .fraud_probability
        )

    payment_df = spark.range(1)
    model_path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        load_and_score()
    train_and_save(False)
    (tmp_path / "version=2").mkdir()
    assert load_and_score() == 0
    train_and_save(True)
    assert (
        load_and_score(),
        load_and_score(version=1),
        (tmp_path / "notes.txt").read_text(),
    ) == (1, 0, "keep")


def test_roc_auc_gives_half_credit_to_ties(spark):
    rng = random.Random(17)
    rows = [(rng.random() < 0.3, float(rng.randrange(6))) for _ in range(200)]
    actual = compute_roc_auc(
        spark.createDataFrame(rows, "is_fraud boolean, score double"), "score"
    ).first()
    assert (actual.scored_rows, actual.roc_auc) == (200, pytest.approx(roc_auc(rows)))
