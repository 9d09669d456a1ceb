"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitlake.session import temporary_settings
from remitlake.sources.workspace import is_small, make_unique_path

MAX_BROADCAST_ROWS = 200_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, cleaning up the upstream shuffle files."""
    spark = df.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_result(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` at a unique path in the shared workspace, so the caller can keep reading it."""
    return materialise(df, make_unique_path(df.sparkSession, label))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it is so small that a single task would read it."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def broadcast_if_small(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows. Otherwise its joins shuffle.

    This triggers a count, and expects a materialised DataFrame with narrow rows. If the rows hold
    arrays, pass their elements as `counted` to count those instead.
    """
    return (
        F.broadcast(df)
        if (df if counted is None else counted).count() <= MAX_BROADCAST_ROWS
        else df
    )


def to_valid_utf8(column: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD so Python can decode it, since Spark strings can hold arbitrary bytes."""
    return F.make_valid_utf8(column)


def row_key(documents: DataFrame) -> Column:
    """Build a join key from `doc_id` and a text hash, to distinguish rows with a null or duplicate `doc_id`."""
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents["text"]).alias("version"),
    )


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null `key_col` and keep the row with the smallest `order_col` per key, nulls last.

    Duplicates are detected from the key column alone, so only rows with duplicate keys are ranked.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    duplicate_keys = (
        keyed_df.groupBy(key_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .select(key_col)
    )
    if duplicate_keys.isEmpty():
        return keyed_df
    duplicate_keys = broadcast_if_small(
        materialise_result(duplicate_keys, "repeated-ids")
    )
    rank = F.row_number().over(
        Window.partitionBy(key_col).orderBy(
            F.asc_nulls_last(order_col), F.to_json(F.struct("*"))
        )
    )
    ranked_df = keyed_df.join(duplicate_keys, key_col, "left_semi").select(
        F.struct("*").alias("row"), rank.alias("rank")
    )
    unique_df = keyed_df.join(
        duplicate_keys, keyed_df[key_col] == duplicate_keys[key_col], "left_anti"
    )
    return unique_df.unionByName(ranked_df.filter("rank = 1").select("row.*"))
