"""Conversions between column values and partition directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_MARKER = "~"

_DAY_FOLDER_PATTERN = r"/year=(?!0000)(\d{4}/month=\d\d/day=\d\d)/"
_SAFE_PARTITION_VALUE_PATTERN = r"\A[ -~]{0,64}\z"


def day_partitions(date: Column) -> dict[str, Column]:
    """Return the zero-padded `year`, `month` and `day` partition columns for a date."""
    return {
        "year": F.date_format(date, "yyyy"),
        "month": F.date_format(date, "MM"),
        "day": F.date_format(date, "dd"),
    }


def day_folder(date: Column) -> Column:
    """Format a date as the partition path `year=YYYY/month=MM/day=DD`."""
    return F.date_format(date, "'year='yyyy'/month='MM'/day='dd")


def date_in_path(path: Column) -> Column:
    """Extract the partition date from a file path; null if it is missing or invalid."""
    partition_match = F.regexp_extract(
        F.concat(F.lit("/"), path), _DAY_FOLDER_PATTERN, 1
    )
    iso_date = F.replace(
        F.replace(partition_match, F.lit("/month="), F.lit("-")),
        F.lit("/day="),
        F.lit("-"),
    )
    return F.nullif(iso_date, F.lit("")).try_cast("date")


def folder_value(text: Column) -> Column:
    """Convert a string to a partition value that is safe on any file system.

    Strings that are too long or not printable ASCII are replaced by their MD5 digest. The empty string
    becomes null, which is how Spark would read it back.
    """
    safe_value = F.when(text.rlike(_SAFE_PARTITION_VALUE_PATTERN), text).otherwise(
        F.concat(F.lit(DIGEST_MARKER), F.md5(text))
    )
    return F.nullif(safe_value, F.lit(""))
