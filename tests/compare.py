"""Helpers for comparing DataFrames with each other, with SQL results and with Python values."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with naive UTC timestamps regardless of the local time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*column_values))


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with a null-safe key, using floats only as tiebreakers."""

    def sort_key(row: Sequence) -> tuple:
        return [repr(cell) for cell in row if not isinstance(cell, float)], [
            c for c in row if isinstance(c, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in type and value, with a tolerance for floating-point summation order."""
    assert len(actual) == len(expected)
    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} != {right}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return type(left) is type(right) and left == right


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet extracts and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that `df` matches the query's columns and rows, except for `ignored_columns`, which SQL cannot express."""
    columns, expected = run_sql(query, data_dir)
    assert [name for name in df.columns if name not in ignored_columns] == columns
    assert_same_rows(collect_sorted_rows(df, *columns), expected)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def read_data_files(data_dir: str) -> dict[str, bytes]:
    """Return the contents of all files under a directory by relative path, skipping hidden and metadata files."""
    paths = (
        path.relative_to(data_dir)
        for path in Path(data_dir).rglob("*")
        if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (data_dir / path).read_bytes() for path in visible_paths}


def roc_auc(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC as the fraction of fraud/non-fraud pairs ranked correctly, counting ties as half."""
    pairs = list(labelled_scores)
    positives, negatives = (
        [score for label, score in pairs if label is target] for target in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / len(positives) / len(negatives)
