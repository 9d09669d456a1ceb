"""Readers for the bank and merchant category dimension tables. Codes must be unique in each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitlake.schemas import DATED_BANK_SCHEMA, DIM_BANK_SCHEMA, DIM_MERCHANT_SCHEMA
from remitlake.sources.tables import read_table, materialize_scratch_table

# Member bank codes, used when no bank table is provided.
MEMBER_BANK_CODES = """
    SBI HDFC ICICI AXIS KOTAK PNB BOB CANARA UNION IDBI INDUSIND YES FEDERAL IOBK CENTRAL
    BOI UCO PAYTM AIRTEL JIOPMTS FINO NSDL IDFC BANDHAN RBL KARNATAKA SARASWAT TJSB ABHYUDAYA APMC
""".split()

# Common merchant category codes and their names, used when no category table is provided.
COMMON_CATEGORIES = {
    "5411": "Grocery Stores",
    "5812": "Restaurants",
    "5541": "Petrol Stations",
    "5912": "Pharmacies",
    "5311": "Department Stores",
    "5732": "Electronics",
    "7011": "Hotels",
    "4121": "Taxi Services",
    "5621": "Clothing",
    "7941": "Sports and Recreation",
    "8099": "Health Services",
    "5200": "Hardware Stores",
    "5944": "Jewellery Stores",
    "4814": "Telecom Services",
    "7832": "Movie Theatres",
    "5942": "Book Stores",
    "5651": "Family Clothing",
    "4111": "Local Transport",
    "7299": "Personal Services",
    "8011": "Doctors and Physicians",
}


def read_banks(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read valid banks from a Parquet path, `.csv` path or JDBC URL. Defaults to `MEMBER_BANK_CODES`."""
    if location:
        return _read(spark, location, "dim_bank", DIM_BANK_SCHEMA)
    return _create_literal_df(
        spark, [(code, None, None) for code in MEMBER_BANK_CODES], DIM_BANK_SCHEMA
    )


def read_dated_banks(spark: SparkSession, location: str) -> DataFrame:
    """Read a bank table that includes an `effective_date` column."""
    return _read(spark, location, "dim_bank", DATED_BANK_SCHEMA)


def read_categories(spark: SparkSession, location: str | None = None) -> DataFrame:
    """Read merchant categories from a Parquet path, `.csv` path or JDBC URL. Defaults to `COMMON_CATEGORIES`."""
    if location:
        return _read(spark, location, "dim_merchant", DIM_MERCHANT_SCHEMA)
    return _create_literal_df(
        spark,
        [(code, name, None) for code, name in COMMON_CATEGORIES.items()],
        DIM_MERCHANT_SCHEMA,
    )


def _read(
    spark: SparkSession, location: str, table: str, schema: StructType
) -> DataFrame:
    if location.startswith("jdbc:"):
        # Materialize the table so Spark has size statistics to choose a broadcast join, even in a streaming query.
        df = spark.read.jdbc(location, table).select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )
        return materialize_scratch_table(df, table)
    if location.endswith(".csv"):
        return spark.read.csv(location, schema, header=True, enforceSchema=False)
    return read_table(spark, location, schema)


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from literals so Spark knows its size when planning a broadcast join."""
    structs = F.array(
        *[F.struct(*[F.lit(value).cast("string") for value in row]) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs)).toDF(*schema.names)
