"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import json
import random
from pathlib import Path

import pytest
from remitlake.schemas import QUEUE
from remitlake.sources.queue import read_queue_stream
from remitlake.sources.silver import SilverTable
from remitlake.streaming import payments
from remitlake.streaming.replay import replay_queue
from remitlake.streaming.silver_upsert import start_silver_upsert
from tests import samples
from tests.compare import collect_sorted_rows
from tests.samples import body, make_delivery


@pytest.fixture(scope="module")
def deliveries() -> list[dict]:
    rows = samples.generate_edge_case_deliveries(random.Random(21), 500)
    return sorted(rows, key=lambda row: (row["received_at"], row["delivery_id"]))


@pytest.fixture(scope="module")
def archive(deliveries, tmp_path_factory) -> str:
    return samples.write_extracts(tmp_path_factory.mktemp("archive"), queue=deliveries)


def test_unsorted_archive_replays_in_order_with_one_file_per_batch(
    spark, deliveries, tmp_path
):
    def record_batch_stats(batch_df, _batch_id: int) -> None:
        batch_stats.append(
            batch_df.selectExpr(
                "min(received_at)", "max(received_at)", "count(DISTINCT file)"
            ).first()
        )

    def start_query(stream_df):
        writer = stream_df.selectExpr(
            "*", "_metadata.file_path AS file"
        ).writeStream.foreachBatch(record_batch_stats)
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    batch_stats = []
    shuffled = random.Random(0).sample(deliveries, len(deliveries))
    replay_queue(
        samples.create_df(spark, shuffled, QUEUE).repartition(8),
        start_query,
        min_slices=3,
    )
    assert [file_count for *_, file_count in batch_stats] == [1, 1, 1]
    assert (
        batch_stats[0][1] < batch_stats[1][0] and batch_stats[1][1] < batch_stats[2][0]
    )


def test_running_stream_picks_up_new_files(spark, banks, lake, tmp_path):
    query = payments.start_dedup(
        read_queue_stream(spark, str(tmp_path / "queue")),
        banks,
        lake,
        interval="0 seconds",
    )
    try:
        for i, transaction_id in enumerate("aab"):
            samples.write_parquet(
                tmp_path / "next.parquet",
                [make_delivery(i, body(transaction_id), i)],
                QUEUE,
            )
            (tmp_path / "next.parquet").rename(tmp_path / "queue" / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        payments.read_payments(spark, lake), "transaction_id", "delivery_id"
    ) == [("a", 0), ("b", 2)]


def test_later_files_update_and_delete_silver_rows(spark, lake):
    def ingest_file(relative_path: str, *lines: str) -> list[tuple]:
        path = Path(lake.bronze, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(lines))
        start_silver_upsert(spark, lake).awaitTermination()
        return collect_sorted_rows(
            SilverTable(spark, lake.silver).read(), "transaction_id", "partition_year"
        )

    assert ingest_file(
        "year=2025/month=01/day=30/1.json", body("a"), body("b"), "cut off"
    ) == [("a", 2025), ("b", 2025)]
    earlier = {"timestamp": "2024-01-01"}
    assert ingest_file(
        "unsorted/2.json", body("a", **earlier), body("b", amount=0, **earlier)
    ) == [("a", 2024)]
    assert ingest_file("unsorted/3.json", body("b")) == [("a", 2024)]
    ((path, line),) = collect_sorted_rows(
        spark.read.parquet(lake.quarantine("bronze_lines")), "object_path", "line"
    )
    assert (Path(path).name, line) == ("1.json", "cut off")
