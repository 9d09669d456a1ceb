"""Register Bronze, Silver and Gold tables in the session catalog, with one database per layer.

SQL queries return the same rows as the library's readers. Spark's JSON source would read a corrupt line
as an all-null row, so `bronze` is a view that strictly parses the `bronze_lines` table.
"""

import json
import re
import uuid
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitlake.functions.folders import DIGEST_MARKER
from remitlake.functions.measures import row_count, sum_counts
from remitlake.operators.gold import METRICS
from remitlake.schemas import (
    BRONZE_PARTITIONS,
    INT,
    COLUMN_TO_JSON_FIELD,
    SILVER,
    SILVER_PARTITIONS,
    STRING,
    build_schema,
)
from remitlake.session import configure_session, run_concurrently
from remitlake.sources.gold import GoldTables
from remitlake.sources.layout import Lake
from remitlake.sources.silver import SilverTable

_BRONZE_LINES_SCHEMA = build_schema(
    line=STRING, **dict.fromkeys(BRONZE_PARTITIONS, INT)
)
_TYPED_FIELDS = {
    "original_index": "bigint",
    "is_fraud": "boolean",
    "fraud_score": "double",
}


@dataclass(frozen=True)
class _Table:
    layer: str
    name: str
    data_format: str
    path: str
    schema: StructType
    partitions: tuple[str, ...] = ()

    @property
    def is_parsed_by_a_view(self) -> bool:
        return self.data_format == "json"


@dataclass(frozen=True)
class LakeCatalog:
    """Catalog entries for a lake's tables in the `PREFIX_bronze`, `PREFIX_silver` and `PREFIX_gold` databases."""

    spark: SparkSession
    lake: Lake
    prefix: str = "payments"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.prefix, re.ASCII):
            raise ValueError(
                f"a database prefix holds only letters, digits and underscores: {self.prefix!r}"
            )

    def _tables(self) -> list[_Table]:
        gold = GoldTables(self.spark, self.lake.gold)
        return [
            _Table(
                "bronze",
                "bronze",
                "json",
                self.lake.bronze,
                _BRONZE_LINES_SCHEMA,
                BRONZE_PARTITIONS,
            ),
            _Table(
                "silver",
                "silver",
                "parquet",
                self.lake.silver,
                SILVER,
                SILVER_PARTITIONS,
            ),
            *(
                _Table("gold", f"metric_{m.name}", "parquet", gold.folder(m), m.schema)
                for m in METRICS
            ),
        ]

    def _full_name(self, table: _Table) -> str:
        return f"{self.prefix}_{table.layer}.{table.name}"

    def _stored_name(self, table: _Table) -> str:
        return self._full_name(table) + ("_lines" if table.is_parsed_by_a_view else "")

    def register(self) -> list[str]:
        """Register all tables as external tables and return their qualified names.

        Call again to refresh the catalog and pick up new partitions and files.
        """
        tables = self._tables()
        for layer in dict.fromkeys(table.layer for table in tables):
            # Use a separate database location so that DROP DATABASE cannot delete the data.
            location = _quote_sql_string(f"{self.lake.state('catalog')}/{layer}")
            configure_session(self.spark).sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}_{layer} LOCATION {location}"
            )
        return run_concurrently(
            self.spark, *[partial(self._register, table) for table in tables]
        )

    def _register(self, table: _Table) -> str:
        name = self._stored_name(table)
        source = "text" if table.is_parsed_by_a_view else table.data_format
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partitions)})"
            if table.partitions
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {source} {partition_clause} "
            f"LOCATION {_quote_sql_string(table.path)} TBLPROPERTIES ('lake.root' = {_quote_sql_string(self.lake.root)})"
        )
        if (
            self._describe(name).get("table_properties", {}).get("lake.root")
            != self.lake.root
        ):
            raise ValueError(f"{name} belongs to another lake; choose another prefix")
        if table.partitions:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)
        if table.is_parsed_by_a_view:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._full_name(table)} AS {_build_valid_records_sql(name)}"
            )
        if "partition_bank" in table.partitions:
            self._spell_out_banks(name)
        return self._full_name(table)

    def _spell_out_banks(self, name: str) -> None:
        """Re-register partitions with hashed directory names under their original bank codes."""

        def build_partition_spec(*values: object) -> str:
            literals = (
                "NULL" if value is None else _quote_sql_string(str(value))
                for value in values
            )
            return f"PARTITION ({', '.join(map(' = '.join, zip(SILVER_PARTITIONS, literals)))})"

        bank = F.col("partition_bank")
        hashed_df = self.spark.table(name).filter(
            bank.startswith(DIGEST_MARKER) & (bank != F.col("sender_bank_code"))
        )
        for year, month, digest, code in (
            hashed_df.select(*SILVER_PARTITIONS, "sender_bank_code")
            .distinct()
            .collect()
        ):
            location = _quote_sql_string(
                SilverTable(self.spark, self.lake.silver).partition_folder(
                    (year, month, digest)
                )
            )
            self.spark.sql(
                f"ALTER TABLE {name} DROP {build_partition_spec(year, month, digest)}"
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {build_partition_spec(year, month, code)} LOCATION {location}"
            )

    def _describe(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def summary(self) -> DataFrame:
        """Return the format, partitioning and row count of each registered table, queried through the catalog."""
        return reduce(DataFrame.union, map(self._summarise, self._tables()))

    def _summarise(self, table: _Table) -> DataFrame:
        partition_columns = self._describe(self._stored_name(table)).get(
            "partition_columns", []
        )
        return (
            self.spark.table(self._full_name(table))
            .groupBy(*partition_columns)
            .count()
            .agg(
                F.lit(table.layer).alias("layer"),
                F.lit(table.name).alias("table_name"),
                F.lit(table.data_format).alias("data_format"),
                F.lit(",".join(partition_columns)).alias("partition_keys"),
                (row_count() if partition_columns else F.lit(0).cast("bigint")).alias(
                    "partition_count"
                ),
                sum_counts("count").alias("row_count"),
            )
        )


def _build_valid_records_sql(lines_table: str) -> str:
    """Build SQL that parses the lines containing exactly one strict JSON object. Mistyped fields become null.

    A random sentinel, which no input can forge, is appended to each line. It parses as the second array
    element only if the line contains exactly one value.
    """
    sentinel = uuid.uuid4().hex
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    string_fields = ", ".join(
        f"`{field}` string"
        for field in COLUMN_TO_JSON_FIELD.values()
        if field not in _TYPED_FIELDS
    )
    json_array = f"""concat('[', line, ',{{"end_of_line": "{sentinel}"}}]')"""
    parsed_array = f"from_json({json_array}, 'array<struct<{string_fields}, end_of_line string>>', {strict_options})"
    columns = ", ".join(
        (
            f"from_json(line, '{field} {_TYPED_FIELDS[field]}', {strict_options}).{field} AS {field}"
            if field in _TYPED_FIELDS
            else f"parsed[0].`{field}` AS `{field}`"
        )
        for field in COLUMN_TO_JSON_FIELD.values()
    )
    return f"""
        SELECT {columns}, {", ".join(BRONZE_PARTITIONS)} FROM {lines_table}
        LATERAL VIEW explode(array({parsed_array})) AS parsed
        WHERE size(parsed) = 2 AND get(parsed, 0) IS NOT NULL AND get(parsed, 1).end_of_line = '{sentinel}'"""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
