"""Small synthetic corpora and helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ke li mo nu pra sti vo wen zu dé rö".split()
_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2009",
    "\u0301",
    "\u088f",
    "\x00",
]
_FRAGMENTS += ["'s", "'", ".", ",", "!", "*"]
_FRAGMENTS += [
    "a",
    "The",
    "É",
    "ß",
    "µ",
    "İ",
    "Σ",
    "×",
    "7",
    "²",
    "語",
    "🙂",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n ",
    "a <|endoftext|> b",
    "Grüße,  世界 🙂\r\n",
    "a" * 30_001,
    "Many words. " * 200_000,
]

edge_case_text_strategy = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join)
)


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return edited_words


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can read it without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return table(spark, rows, "doc_id long, text string")


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(
    result_df: DataFrame, query: str, data_dir: str | Path, table_name: str
) -> None:
    """Assert that `result_df` matches a DuckDB query over one Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert Counter(result_df.collect()) == Counter(expected.fetchall())
