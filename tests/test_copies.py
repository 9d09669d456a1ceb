"""Test each payment deduplication strategy against a pure-Python reference implementation."""

import random
from collections import Counter
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from remitlake.operators import copies
from remitlake.operators.silver import silver_rows
from remitlake.schemas import BRONZE
from remitlake.session import temporary_settings
from remitlake.sources.extracts import Extracts
from tests import samples
from tests.compare import sort_rows, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def bronze(spark, tmp_path_factory):
    rng = random.Random(31)
    hot_key_records = [
        samples.record(
            "hot", amount=str(rng.randrange(9)), city=rng.choice([None, "x"])
        )
        for _ in range(200)
    ]
    folder = samples.write_extracts(
        tmp_path_factory.mktemp("copies"),
        bronze=samples.generate_edge_case_records(rng, 400) + hot_key_records,
    )
    return Extracts(spark, folder).bronze()


@pytest.fixture(
    params=["few repeats", "colliding fingerprints", "too many repeats to broadcast"]
)
def way(request, monkeypatch, spark) -> Iterator[str]:
    if request.param == "colliding fingerprints":
        original_xxhash64 = F.xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda column: original_xxhash64(column) % 300
        )
    broadcast_threshold = (
        "-1" if request.param == "too many repeats to broadcast" else "10MB"
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        yield request.param


def deduplicate_in_python(bronze_df) -> list[tuple]:
    def nulls_last_key(row: tuple[datetime | None, ...]) -> list:
        return [(value is None, value) for value in row]

    first_row_by_id = {}
    for row in sorted(
        collect_sorted_rows(
            copies.with_event_time(bronze_df), "event_ts", *BRONZE.names
        ),
        key=nulls_last_key,
    ):
        first_row_by_id.setdefault(row[1], row[1:])
    return sort_rows(first_row_by_id.values())


def test_deduplication_keeps_earliest_record_and_breaks_ties_by_value(bronze, way):
    deduplicated_df = copies.deduplicate_records(bronze.repartition(5))
    assert collect_sorted_rows(deduplicated_df, *BRONZE.names) == deduplicate_in_python(
        bronze
    )
    assert ("Broadcast" in get_query_plan(deduplicated_df)) == (
        way != "too many repeats to broadcast"
    )


def test_flags_all_but_the_retained_record_as_duplicates(bronze, way):
    flagged_rows = collect_sorted_rows(copies.flag_duplicates(bronze.repartition(5)))
    assert Counter(row[:-1] for row in flagged_rows) == Counter(
        collect_sorted_rows(bronze)
    )
    assert sort_rows(
        row[:-1] for row in flagged_rows if not row[-1]
    ) == deduplicate_in_python(bronze)


def test_hot_key_is_partially_deduplicated_before_shuffle(bronze):
    assert "row_number(), 1, Partial" in get_query_plan(
        copies.deduplicate_records(bronze)
    )


def test_unique_record_scan_uses_predicate_pushdown_and_column_pruning(bronze):
    plan = get_query_plan(
        silver_rows(bronze).filter(F.col("status") == "failed").select("amount")
    )
    read_schema = "transaction_id:string,txn_timestamp:string,sender_bank_code:string,amount:string,status:string"
    assert "EqualTo(status,failed)" in plan
    assert f"ReadSchema: struct<{read_schema}>" in plan
