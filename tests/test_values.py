"""Tests for timestamp and amount parsing, partition paths, and exact rounding."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from remitlake.functions.exact import ExactSum, rounded_percent
from remitlake.functions.folders import date_in_path, folder_value
from remitlake.functions.values import amount_value, event_time
from tests.compare import collect_sorted_rows


def applied(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.select("text", column_fn(F.col("text")))))


def test_event_time_parses_only_supported_iso_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-01T05:00:00": datetime(2024, 1, 1, 5),
        "2024-01-01 23:59:59.5": datetime(2024, 1, 1, 23, 59, 59, 500_000),
        "1500-01-01T00:00:00.000001": datetime(1500, 1, 1, 0, 0, 0, 1),
    }
    invalid = ["2023-02-29", "0000-01-01", "2024-1-1", "2024-01-01T24:00:00"]
    invalid += ["2024-01-01T10:00:60", "2024-01-01T10:00"]
    invalid += ["2024-01-01T10:00:00Z", "2024-01-01T10:00:00.1234567"]
    invalid += [" 2024-01-01", "2024-01-01\n", "٢٠٢٤-01-01", "", None]
    assert applied(spark, event_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_amount_value_parses_only_finite_decimal_numbers(spark):
    valid = {"12": 12.0, " -64.5 ": -64.5, "+.5": 0.5, "5.": 5.0, "1.5E3": 1500.0}
    invalid = [
        "1,250.00",
        "NaN",
        "Infinity",
        "1e999",
        "true",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        ".",
        "",
        None,
    ]
    assert applied(spark, amount_value, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_date_in_path_requires_valid_date_partition(spark):
    valid = {"s3://x/year=2024/month=02/day=29/a.json": date(2024, 2, 29)}
    valid |= {"year=2025/month=01/day=02/b/c": date(2025, 1, 2)}
    invalid = [
        "year=2023/month=02/day=29/a",
        "year=2024/month=2/day=9/a",
        "leap_year=2024/month=02/day=29/a",
        "a.json",
    ]
    assert applied(spark, date_in_path, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_partition_values_are_short_ascii_and_distinct(spark):
    partition_values = applied(
        spark, folder_value, ["ALFA ", "a/b", "", "ö", "ō", "x" * 300, "x" * 301]
    )
    assert (
        partition_values.pop("ALFA "),
        partition_values.pop("a/b"),
        partition_values.pop(""),
    ) == ("ALFA ", "a/b", None)
    assert len(set(partition_values.values())) == 4
    assert all(
        value.isascii() and len(value) < 40 for value in partition_values.values()
    )


def round_half_up(value: Fraction, scale: int) -> float:
    units = int(abs(value) * 10**scale + Fraction(1, 2))
    return (units if value >= 0 else -units) / 10**scale


def test_sums_and_means_round_half_away_from_zero(spark):
    rng = random.Random(5)
    groups = {
        n: [
            Decimal(rng.randrange(-3000, 3000) * 5) / 1000
            for _ in range(rng.randint(1, 4))
        ]
        for n in range(400)
    }
    df = spark.createDataFrame(
        [(n, float(x)) for n, values in groups.items() for x in values],
        "n long, x double",
    )
    exact_sum = ExactSum.of(F.col("x"))
    expected = {
        (
            n,
            round_half_up(Fraction(sum(values)), 2),
            round_half_up(Fraction(sum(values)) / len(values), 2),
        )
        for n, values in groups.items()
    }
    assert (
        set(
            collect_sorted_rows(
                df.groupBy("n").agg(exact_sum.total(), exact_sum.mean())
            )
        )
        == expected
    )


def test_sums_are_exact_across_magnitudes_and_scales(spark):
    rng = random.Random(6)
    groups = {
        n: [
            Decimal(rng.randrange(-(10**9), 10**9)).scaleb(-rng.randrange(10))
            for _ in "abc"
        ]
        for n in range(300)
    }
    df = spark.createDataFrame(
        [(n, float(x)) for n, values in groups.items() for x in values],
        "n long, x double",
    )
    result_df = df.groupBy("n").agg(ExactSum.of(F.col("x")).ordinary)
    assert dict(collect_sorted_rows(result_df)) == {
        n: sum(values) for n, values in groups.items()
    }


def test_sums_and_means_include_large_values_and_ignore_nulls(spark):
    rows = [
        ("huge", 1e300),
        ("huge", 1e300),
        ("mixed", 4e14),
        ("mixed", 0.5),
        ("mixed", None),
        ("none", None),
    ]
    exact_sum = ExactSum.of(F.col("x"))
    result_df = (
        spark.createDataFrame(rows, "name string, x double")
        .groupBy("name")
        .agg(exact_sum.total(), exact_sum.mean())
    )
    assert collect_sorted_rows(result_df) == [
        ("huge", 2e300, 1e300),
        ("mixed", 4e14 + 0.5, 2e14 + 0.25),
        ("none", None, None),
    ]


def test_sum_is_rounded_once_regardless_of_magnitude_or_precision(spark):
    expected_totals = {
        (100_000_000_000_000.125, -100_000_000_000_000.0): 0.13,
        (100_000_000_000_000.1, -100_000_000_000_000.0): 0.1,
        (100_000_000_000_000.25, -100_000_000_000_000.0, 0.005): 0.26,
        (1e31, 2e14, -1e31): 2e14,
        (1e24, 0.125, -1e24): 0.13,
        (0.0049999999999999,): 0.0,
        (0.0049999999999999, 1e-16): 0.01,
        (-1.0, 0.005, 1e-20): -0.99,
        (1.0, -0.005): 1.0,
    }
    df = spark.createDataFrame(
        [(n, x) for n, values in enumerate(expected_totals) for x in values],
        "n long, x double",
    )
    assert collect_sorted_rows(
        df.groupBy("n").agg(ExactSum.of(F.col("x")).total())
    ) == list(enumerate(expected_totals.values()))


def test_percentages_round_half_up(spark):
    pairs = [
        (1, 1600),
        (1, 200_000),
        (1, 200_001),
        (2, 3),
        (0, 5),
        (10**12, 8 * 10**12 + 1),
    ]
    df = spark.createDataFrame([*pairs, (0, 0)], "part long, whole long")
    actual = collect_sorted_rows(
        df.select("*", rounded_percent(F.col("part"), F.col("whole")))
    )
    expected = {
        (part, whole, round_half_up(Fraction(100 * part, whole), 3))
        for part, whole in pairs
    }
    assert set(actual) == {(0, 0, None), *expected}
