"""File-based streaming source for the payment queue: a landing directory of Parquet delivery files.

The streaming jobs accept any stream with the `QUEUE` schema, so another source, such as Kafka, only
needs to be projected onto that schema. Deliveries must arrive in `ARRIVAL_ORDER` across
micro-batches; order within a micro-batch does not matter.
"""

from pyspark.sql import DataFrame, SparkSession

from remitlake.schemas import QUEUE
from remitlake.session import configure_session
from remitlake.sources.files import Files


def read_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read all deliveries currently under `path` as a batch."""
    return (
        configure_session(spark)
        .read.schema(QUEUE)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def read_queue_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the deliveries under `path`. If `max_files_per_batch` is set, the oldest files are read first."""
    Files(spark).make_folder(path)
    reader = (
        configure_session(spark)
        .readStream.schema(QUEUE)
        .options(recursiveFileLookup="true", maxFileAge="36500d")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)
