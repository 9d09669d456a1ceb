"""Tests that a journal returns each row exactly once despite batch replays, scanning few directories."""

from pathlib import Path

from remitlake.schemas import LONG, STRING, build_schema
from remitlake.streaming.runtime import Journal
from tests import samples
from tests.compare import collect_sorted_rows

VALUES_SCHEMA = build_schema(value=LONG)


def test_compaction_does_not_drop_or_duplicate_rows(monkeypatch, spark, tmp_path):
    monkeypatch.setattr("remitlake.streaming.runtime.COMPACT_EVERY", 3)
    journal, periods, expected = (
        Journal(spark, str(tmp_path)),
        ["busy", "quiet", "unused"],
        set(),
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 6, 7, 8, 9, 9, 10):
        rows = [
            {"period": period, "value": 100 + batch_id}
            for period in periods[: 1 if batch_id % 4 else 2]
        ]
        journal.append(
            samples.create_df(spark, rows, build_schema(VALUES_SCHEMA, period=STRING)),
            batch_id,
            periods,
        )
        expected |= {(row["period"], row["value"], batch_id) for row in rows}

    for last_batch_id in (-1, 2, 8, 9, 10):
        actual = collect_sorted_rows(
            journal.appended(periods, last_batch_id, VALUES_SCHEMA),
            "period",
            "value",
            "added_in",
        )
        assert sorted(actual) == sorted(
            row for row in expected if row[2] <= last_batch_id
        )
    scanned_dirs = {
        Path(path).parent.name
        for path in journal.appended(["busy"], 10, VALUES_SCHEMA).inputFiles()
    }
    assert scanned_dirs == {"micro_batch=9", "micro_batch=10"}
