"""Helpers for staging extracts as job inputs in an isolated lake."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from remitlake.operators.deliveries import route, validate
from remitlake.operators.silver import silver_rows, stored_rows
from remitlake.plans.card_load import load_card_export
from remitlake.sources.cards import write_card_export
from remitlake.sources.extracts import Extracts
from remitlake.sources.layout import PLAIN_JSON, Lake
from remitlake.sources.silver import SilverTable
from remitlake.sources.tables import materialize_working_table
from remitlake.sources.workspace import make_unique_path, scratch_dir


def new_lake(spark: SparkSession, json_suffix: str = PLAIN_JSON) -> Lake:
    """Return an empty lake in the shared directory."""
    return Lake(make_unique_path(spark, "lake"), json_suffix)


def generate_unique_prefix() -> str:
    """Generate a prefix for a lake's database names that is unique within the session catalog."""
    return f"lake_{uuid.uuid4().hex[:12]}"


def derive_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Derive Silver from the Bronze extract without writing it."""
    return silver_rows(Extracts(spark, folder).bronze())


def create_lake_with_silver(spark: SparkSession, folder: str) -> Lake:
    """Create a lake with a Silver table built from the Bronze extract."""
    lake = new_lake(spark)
    SilverTable(spark, lake.silver).replace(
        stored_rows(Extracts(spark, folder).bronze())
    )
    return lake


def read_validated_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the archived deliveries."""
    extracts = Extracts(spark, folder)
    return validate(extracts.queue(), extracts.banks())


def read_routed_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived deliveries and apply the same routing rules as live ingestion."""
    return route(read_validated_queue(spark, folder))


@contextmanager
def card_export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Write the card extract as a temporary CSV export for the card loader and yield its path."""
    with scratch_dir(spark, "card-export") as temp_dir:
        write_card_export(
            Extracts(spark, folder).cards(), f"{temp_dir}/export", compression="gzip"
        )
        yield f"{temp_dir}/export"


@contextmanager
def queue_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Write the archived deliveries to a temporary queue directory and yield its path."""
    with scratch_dir(spark, "queue") as path:
        materialize_working_table(Extracts(spark, folder).queue(), path)
        yield path


def load_cards(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Load the card extract into the lake's Bronze layer."""
    with card_export(spark, folder) as export_path:
        load_card_export(spark, export_path, lake, multiline=True)
