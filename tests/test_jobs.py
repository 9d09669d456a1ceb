"""File-based tests for the card load, compaction, notifications, catalog, end-to-end run and CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from remitlake import cli
from remitlake.operators.deliveries import route, validate
from remitlake.operators.gold import BANK_PERFORMANCE
from remitlake.plans import compaction, lake_run, notices
from remitlake.plans.audit_trail import audit_lake
from remitlake.plans.bank_history import apply_bank_list
from remitlake.plans.card_load import load_card_export, read_card_load
from remitlake.plans.gold import silver_to_gold
from remitlake.plans.silver import bronze_to_silver
from remitlake.schemas import (
    CARD_HISTORY_SCHEMA,
    DATED_BANK_SCHEMA,
    DIM_BANK_SCHEMA,
    QUEUE,
    SILVER,
)
from remitlake.session import temporary_settings
from remitlake.sources.bronze import read_lines
from remitlake.sources.cards import parsed_card_export, write_card_export
from remitlake.sources.catalog import LakeCatalog
from remitlake.sources.dimensions import read_banks, read_categories
from remitlake.sources.gold import GoldTables
from remitlake.sources.layout import Lake
from remitlake.sources.queue import read_queue
from tests import samples
from tests.compare import read_data_files, collect_sorted_rows
from tests.samples import ABSENT, body, make_card, make_delivery


@pytest.fixture
def export(spark, tmp_path):
    def write_export(*cards: dict, name: str = "export") -> str:
        write_card_export(
            samples.create_df(spark, cards, CARD_HISTORY_SCHEMA), str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_export


def write_text_file(root: str, name: str, text: str) -> None:
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_validation_reports_first_failed_rule(spark, banks):
    expected_reasons = {
        body("t"): None,
        body("t", amount=200000, upi_app="", timestamp="whenever"): None,
        "not json": "Malformed body",
        '{"status": "up"}': "Missing field: transaction_id",
        body("t", timestamp=None, status=ABSENT): "Missing field: timestamp",
        body("t", amount="12", currency=ABSENT): "Missing field: currency",
        body("t", amount="12"): "Amount not a number",
        body("t", amount=True): "Amount not a number",
        body("t", amount=0, sender_bank_code="X"): "Invalid amount: 0",
        body("t").replace("250.0", "2.000001E5"): "Invalid amount: 2.000001E5",
        body("t").replace("250.0", "1e999"): "Invalid amount: 1e999",
        body("t", sender_bank_code="ALFA ", currency="USD"): "Unknown bank: ALFA ",
        body("t", currency="inr"): "Invalid currency: inr",
    }
    queue_df = samples.create_df(
        spark,
        [make_delivery(i, text) for i, text in enumerate(expected_reasons)],
        QUEUE,
    )
    assert (
        dict(collect_sorted_rows(validate(queue_df, banks), "body", "reason"))
        == expected_reasons
    )


def test_card_load_writes_payments_to_round_robin_partitions(spark, lake, export):
    cards = [make_card(0, amount=1.005, v1=-12.3445, class_label=1)]
    cards += [make_card(25, time_offset=1e300), make_card(121), make_card(3, v1=None)]
    audit_df = load_card_export(spark, export(*cards), lake, chunk_size=10)
    columns = (
        "original_index",
        "txn_timestamp",
        "amount",
        "fraud_score",
        "folder_date",
    )
    assert collect_sorted_rows(read_card_load(spark, lake), *columns) == [
        (0, "2024-01-01T01:01:01", "1.01", 1.2345, date(2024, 1, 1)),
        (121, "2024-01-01T01:03:02", "120.5", 0.05, date(2024, 1, 1)),
        (25, None, "120.5", 0.05, date(2024, 3, 1)),
    ]
    assert collect_sorted_rows(audit_df, "lines_read", "records", "fraud_count") == [
        (4, 3, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(lake.quarantine("card_lines")), "original_index", "reason"
    ) == [(3, "missing_v1")]


def test_card_reload_overwrites_only_its_own_files(spark, lake, export):
    write_text_file(
        lake.bronze, "year=2024/month=01/day=01/neighbour.json", body("live")
    )
    load_card_export(spark, export(make_card(0), make_card(10_000)), lake)
    load_card_export(spark, export(make_card(0), name="other"), lake, name="other")
    load_card_export(
        spark,
        export(make_card(0, amount=7.0), make_card(10_000), name="corrected"),
        lake,
    )
    stored_rows = [
        json.loads(line)
        for text in read_data_files(lake.bronze).values()
        for line in text.splitlines()
    ]
    assert sorted(row["amount"] for row in stored_rows) == [7.0, 120.5, 120.5, 250.0]

    shorter_export = export(make_card(0), make_card(2), name="shorter")
    for chunk_size, partition_dates in (
        (2, [date(2024, 1, 1), date(2024, 2, 1)]),
        (10_000, [date(2024, 1, 1)] * 2),
    ):
        load_card_export(spark, shorter_export, lake, chunk_size)
        assert collect_sorted_rows(
            read_card_load(spark, lake), "original_index", "folder_date"
        ) == list(zip((0, 2), partition_dates))
    assert len(read_data_files(lake.bronze)) == 3


def test_raw_export_is_parsed_by_header_and_indexed_in_line_order(
    spark, lake, tmp_path
):
    header = "Class,Note.1,Amount,V1,Time\n"
    export_path = str(tmp_path / "export")
    write_text_file(
        export_path,
        "b.csv",
        header + "".join(f"0,x,{i},1.5,0\n" for i in range(2, 200)),
    )
    write_text_file(export_path, "a.csv", header + '"1",x,0,1.5,0\n0,x,1,,0\n')
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        load_card_export(spark, export_path, lake)
    loaded_rows = sorted(
        collect_sorted_rows(
            read_card_load(spark, lake),
            "original_index",
            "amount",
            "is_fraud",
            "transaction_id",
        )
    )
    assert loaded_rows == [
        (index, f"{index}.0", index == 0, None) for index in range(200) if index != 1
    ]

    write_text_file(str(tmp_path), "narrow.csv", "Time,Amount\n0,1\n")
    with pytest.raises(ValueError, match="lacks V1, Class"):
        load_card_export(spark, str(tmp_path / "narrow.csv"), lake)


def test_bank_history_adds_one_version_per_change(spark, lake, banks):
    def apply_snapshot(*rows: tuple) -> list[tuple]:
        snapshot_df = samples.create_df(
            spark,
            [dict(zip(DATED_BANK_SCHEMA.names, row)) for row in rows],
            DATED_BANK_SCHEMA,
        )
        history_df = apply_bank_list(snapshot_df, lake.bank_history).filter(
            "bank_code = 'ALFA'"
        )
        return collect_sorted_rows(
            history_df, "version", "bank_name", "valid_from", "valid_to", "is_listed"
        )

    may, july = date(2024, 5, 1), date(2024, 7, 1)
    apply_bank_list(banks, lake.bank_history)
    expected_versions = [(1, "Alfa Bank", None, may, True), (2, None, may, None, True)]
    assert (
        apply_snapshot(("ALFA", None, "@alfa", may))
        == apply_snapshot(("ALFA", None, "@alfa", july))
        == expected_versions
    )
    assert len(list(Path(lake.bank_history).iterdir())) == 2
    assert apply_snapshot() == [(*version[:4], False) for version in expected_versions]
    write_text_file(lake.bank_history, "edition=4/part-00000-half-written.parquet", "")
    assert apply_snapshot(("ALFA", "Alfa", "@alfa", july))[1:] == [
        (2, None, may, july, True),
        (3, "Alfa", july, None, True),
    ]


def test_compaction_preserves_valid_lines_and_source_files(spark, lake, tmp_path):
    partition_dir = "year=2025/month=01/day=30"
    output_path = str(tmp_path / "copy")
    for i in range(12):
        write_text_file(
            lake.bronze, f"{partition_dir}/{i}.json", f" {body(str(i % 5))}\r\n\n"
        )
    write_text_file(lake.bronze, f"{partition_dir}/broken.json", "{")
    write_text_file(lake.bronze, "year=2025/month=01/day=31/empty.json", "")
    write_text_file(lake.bronze, "unsorted/x.json", body("x"))
    source_files = read_data_files(lake.bronze)

    for _ in range(2):
        counts_df = compaction.compact_bronze(
            spark, lake.bronze, output_path, lake.quarantine("lines")
        )
        assert set(collect_sorted_rows(counts_df)) == {
            (date(2025, 1, 30), 13, 12, 1, 1),
            (date(2025, 1, 31), 1, 0, 0, 0),
            (None, 1, 1, 0, 1),
        }
    valid_df = read_lines(spark, lake.bronze).filter("line <> '{'")
    assert collect_sorted_rows(
        read_lines(spark, output_path), "folder_date", "line"
    ) == collect_sorted_rows(valid_df, "folder_date", "line")
    assert read_data_files(lake.bronze) == source_files
    with pytest.raises(ValueError, match="apart"):
        compaction.compact_bronze(
            spark, lake.bronze, lake.root, lake.quarantine("lines")
        )


def test_compaction_rejects_output_path_with_unrelated_files(spark, lake, tmp_path):
    write_text_file(lake.bronze, "unsorted/x.json", body("x"))
    write_text_file(str(tmp_path), "notes/plan.txt", "keep")
    with pytest.raises(ValueError, match="another folder"):
        compaction.compact_bronze(
            spark, lake.bronze, str(tmp_path / "notes"), lake.quarantine("lines")
        )
    assert read_data_files(tmp_path / "notes") == {"plan.txt": b"keep"}


def test_compaction_fails_if_output_is_missing_lines(
    monkeypatch, spark, lake, tmp_path
):
    write_text_file(lake.bronze, "unsorted/x.json", f"{body('x')}\n{body('y')}")
    write_lines = compaction.write_lines
    monkeypatch.setattr(
        compaction,
        "write_lines",
        lambda lines_df, path: write_lines(lines_df.limit(1), path),
    )
    with pytest.raises(RuntimeError, match="differs"):
        compaction.compact_bronze(
            spark, lake.bronze, str(tmp_path / "copy"), lake.quarantine("lines")
        )


def test_notification_writes_are_idempotent(spark, banks, lake):
    rows = [make_delivery(1, body("t", is_fraud=True))]
    rows += [
        make_delivery(7, " cut\n", receive_count=3),
        make_delivery(8, "x", receive_count=2),
    ]
    queue_df = samples.create_df(spark, rows, QUEUE)
    routed_df = route(validate(queue_df, banks))
    for _ in range(2):
        assert collect_sorted_rows(
            notices.store_alerts(routed_df, lake), "subject"
        ) == [("FRAUD ALERT Rs 250.0 ALFA",)]
        assert collect_sorted_rows(
            notices.store_digests(routed_df, lake), "transaction_ids"
        ) == [(["t"],)]
        counters_df = notices.store_counters(routed_df, lake)
        assert collect_sorted_rows(counters_df, "batch_id", "processed", "errors") == [
            (0, 1, 0),
            (2, 0, 2),
        ]
        assert collect_sorted_rows(
            notices.store_dead_letters(queue_df, lake), "message_id", "body"
        ) == [(7, " cut\n")]
    assert all(
        name.startswith("dead_date=2025-01-30/")
        for name in read_data_files(lake.dead_letters)
    )


def test_notifications_update_when_batch_or_message_gains_deliveries(
    spark, banks, lake
):
    def store_notifications(*rows: dict) -> list[list[tuple]]:
        queue_df = samples.create_df(spark, rows, QUEUE)
        routed_df = route(validate(queue_df, banks))
        return [
            collect_sorted_rows(
                notices.store_digests(routed_df, lake), "batch_id", "fraud_count"
            ),
            collect_sorted_rows(
                notices.store_counters(routed_df, lake), "batch_id", "processed"
            ),
            collect_sorted_rows(
                notices.store_dead_letters(queue_df, lake), "body", "deliveries"
            ),
        ]

    fraud_deliveries = [
        make_delivery(i, body(f"t{i}", is_fraud=True)) for i in range(4)
    ]
    later, earlier = (
        make_delivery(i, f"cut {i}", 86_400 * i, message_id=6, receive_count=3)
        for i in (7, 6)
    )
    store_notifications(fraud_deliveries[0], fraud_deliveries[3], later)
    assert store_notifications(*fraud_deliveries[:3], later, earlier) == [
        [(0, 3), (1, 1)],
        [(0, 3), (1, 1), (2, 0)],
        [("cut 6", 2)],
    ]


@pytest.fixture
def sources(tmp_path, export) -> tuple[str, str]:
    rows = [
        make_delivery(1, body("live")),
        make_delivery(2, body("caught", is_fraud=True)),
        make_delivery(3, "?"),
    ]
    samples.write_parquet(tmp_path / "queue" / "0.parquet", rows, QUEUE)
    return str(tmp_path / "queue"), export(make_card(0, class_label=1), make_card(1))


def test_run_resumes_from_first_incomplete_stage(
    monkeypatch, spark, banks, lake, sources
):
    run = lake_run.LakeRun(spark, *sources, banks, lake, catalog_prefix="resumed")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake_run, "silver_to_gold", lambda *_: 1 / 0)
        run.execute("first")
    silver_files = read_data_files(lake.silver)
    assert set(
        collect_sorted_rows(
            run.execute("first"), "stage", "status", "rows_read", "rows_written"
        )
    ) == {
        ("ingest", "succeeded", 3, 1),
        ("history", "succeeded", 2, 2),
        ("silver", "succeeded", 3, 3),
        ("gold", "failed", None, None),
        ("gold", "succeeded", 3, 8),
        ("catalog", "succeeded", 0, 7),
    }
    assert read_data_files(lake.silver) == silver_files
    history_df = run.history_with_notices("first").filter("notices > 0 OR attempt = 2")
    assert collect_sorted_rows(
        history_df, "attempt", "stage", "notices", "error_text"
    ) == [
        (1, "gold", 1, "ZeroDivisionError: division by zero"),
        (2, "catalog", 0, None),
        (2, "gold", 0, None),
    ]

    run.execute("second")
    bank_performance_df = GoldTables(spark, lake.gold).read(BANK_PERFORMANCE)
    assert collect_sorted_rows(
        bank_performance_df, "partition_year", "total_transactions", "fraud_count"
    ) == [(2024, 2, 1), (2025, 1, 0)]

    write_text_file(lake.bronze, "year=2025/month=02/day=01/late.json", body("late"))
    february_query = "SELECT transaction_id FROM resumed_bronze.bronze WHERE year = 2025 AND month = 2"
    assert spark.sql(february_query).isEmpty()
    LakeCatalog(spark, lake, "resumed").register()
    assert collect_sorted_rows(spark.sql(february_query)) == [("late",)]
    with parsed_card_export(spark, sources[1]) as cards_df:
        audit = audit_lake(read_queue(spark, sources[0]), cards_df, banks, lake)
    assert [
        outcome
        for *_, outcome in collect_sorted_rows(
            audit.trail, "producer", "source_id", "fate"
        )
    ] == [
        *["silver"] * 3,
        "fraud_alert",
        "quarantined",
    ]
    assert collect_sorted_rows(audit.disagreements, "layer", "expected", "stored") == [
        ("bronze", 0, 1)
    ]
    with pytest.raises(ValueError, match="another lake"):
        LakeCatalog(spark, Lake(f"{lake.root}-other"), "resumed").register()


def test_corrupt_lines_are_counted_and_catalog_tables_match_library_reads(spark, lake):
    valid_lines = [
        body("a", sender_bank_code="SBÍ"),
        body("b", is_fraud="true", sender_bank_code="SBÍ", timestamp="soon"),
    ]
    corrupt_lines = [
        body("cut")[:-9],
        f"{body('trailing')} x",
        f"[{body('listed')}]",
        "null",
    ]
    write_text_file(
        lake.bronze,
        "year=2025/month=01/day=30/1.json",
        "\n".join([*valid_lines, "", *corrupt_lines]),
    )
    audit_df = bronze_to_silver(
        spark, lake.bronze, lake.silver, lake.audit("silver"), lake.corrupt_lines
    )
    assert collect_sorted_rows(
        audit_df, "records_read", "corrupt_lines", "silver_rows"
    ) == [(2, 4, 2)]
    assert {
        line
        for (line,) in collect_sorted_rows(
            spark.read.parquet(lake.corrupt_lines), "line"
        )
    } == set(corrupt_lines)

    silver_to_gold(spark, lake.silver, lake.gold, lake.audit("gold"))
    for _ in range(2):
        LakeCatalog(spark, lake, "agreeing").register()
        totals_df = spark.sql(
            "SELECT count(*), count_if(is_fraud), sum(amount) FROM agreeing_bronze.bronze"
        )
        assert collect_sorted_rows(totals_df) == [(2, 0, 500.0)]
        silver_df = spark.table("agreeing_silver.silver")
        assert (silver_df.columns, silver_df.count()) == (SILVER.names, 2)
        assert collect_sorted_rows(
            silver_df.filter("partition_bank = 'SBÍ'"), "transaction_id"
        ) == [("a",), ("b",)]


def test_cli_runs_pipeline_step_by_step(spark, lake, sources, tmp_path, capsys):
    samples.write_parquet(tmp_path / "banks.parquet", samples.BANKS, DIM_BANK_SCHEMA)
    samples.write_parquet(
        tmp_path / "next.parquet", samples.BANK_UPDATES, DATED_BANK_SCHEMA
    )
    write_text_file(str(tmp_path), "new/1.json", body("merged"))
    write_text_file(str(tmp_path), "older/2025/01/30/caught.json", body("caught"))
    for command in (
        f"stream ingest --queue {sources[0]} --banks {tmp_path}/banks.parquet",
        f"redrive --queue {sources[0]} --banks {tmp_path}/banks.parquet",
        f"load-cards --export {sources[1]}",
        "silver",
        f"audit --queue {sources[0]} --export {sources[1]} --banks {tmp_path}/banks.parquet --output {tmp_path}/audit",
        f"import-alerts --store {tmp_path}/older",
        f"update-banks --list {tmp_path}/next.parquet",
        "replay-month --year 2024 --month 1",
        "gold",
        f"merge --files {tmp_path}/new",
        "compact-silver",
        "refresh-gold",
        "warehouse",
        "rejects",
        "enrich",
        f"strict --banks {tmp_path}/banks.parquet",
        f"dead-letters --queue {sources[0]}",
        f"statement --year 2024 --month 1 --output {tmp_path}/statement",
        f"report fraud_all_sources --output {tmp_path}/exposure",
    ):
        cli.main([*command.split(), "--lake", lake.root])
    capsys.readouterr()
    cli.main(
        [
            "sql",
            "SELECT sum(total_transactions) * 1001 FROM payments_gold.metric_daily_gmv",
            "--lake",
            lake.root,
        ]
    )
    assert "4004" in capsys.readouterr().out
    for table_path in (
        f"{lake.warehouse}/fact_payment",
        lake.table("enriched"),
        lake.table("strict"),
    ):
        assert spark.read.parquet(table_path).count() == 4
    assert spark.read.parquet(f"{tmp_path}/audit").isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/statement"), "transactions"
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/exposure"), "silver_only", "alerts_only"
    ) == [(1, 1)]


def test_dimension_tables_load_from_csv_or_defaults(spark, tmp_path):
    write_text_file(
        str(tmp_path),
        "categories.csv",
        "mcc_code,category_name,merchant_tier\n0100,Tea Stalls,\n",
    )
    assert collect_sorted_rows(
        read_categories(spark, str(tmp_path / "categories.csv"))
    ) == [("0100", "Tea Stalls", None)]
    assert read_banks(spark).select("bank_code").distinct().count() == 30
    assert (
        read_categories(spark).filter("mcc_code = '5411'").first().category_name
        == "Grocery Stores"
    )
