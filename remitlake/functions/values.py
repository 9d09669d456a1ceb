"""Parse raw strings into typed values. Unparsable input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlake import rules

MICROS_PER_SECOND = 1_000_000

# Spark's casts are too permissive (time zones, "1d", "NaN"), so the format is validated first.
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_DECIMAL_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < float("inf"), number)


def event_time(text: Column) -> Column:
    """Parse a UTC timestamp from `YYYY-MM-DD`, optionally followed by `T` or a space and a time of day."""
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def amount_value(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), finite(text.try_cast("double")))


def is_allowed_amount(amount: Column) -> Column:
    """Return whether an amount is positive and within the payment limit; null for null input."""
    return (amount > 0) & (amount <= rules.MAX_AMOUNT)


def is_allowed_amount_string(text: Column) -> Column:
    """Return whether a string is an allowed amount; null for null input. The format is validated only once."""
    return text.rlike(_DECIMAL_NUMBER_PATTERN) & is_allowed_amount(
        text.try_cast("double")
    )


def is_true(flag: Column) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def first_match(
    *cases: tuple[Column, Column | str], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) pair."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)
