"""Strict JSON object parsing with Spark's built-in parser.

By default `from_json` ignores trailing content after the first value, cannot distinguish `12` from
`"12"` in a string field and normalizes `500.00` to `500.0`. The payment rules depend on all three
distinctions. Values are therefore tagged with a marker before parsing, and a sentinel element is
appended that the parser reaches only if the input is exactly one value. The marker is random, so
input data cannot spoof it.

`parse_fields` returns each field as a token: the marker, a type letter that distinguishes unquoted
numbers and booleans from text, and the value in its original format. The `as_*` functions decode tokens.
"""

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from remitlake.functions.values import finite, first_match

_MARKER = f"~{secrets.token_urlsafe(6)}"
_TEXT, _BARE = f"{_MARKER}T", f"{_MARKER}B"
_TRUE, _FALSE = f"{_BARE}true", f"{_BARE}false"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
_UNQUOTED_VALUE_PATTERN = r"[ \t\r\n]*+:[ \t\r\n]*+(true|false|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_MEMBER_OR_STRING_PATTERN = rf'("{_STRING_CONTENT_PATTERN}"\s*+:\s*+"){_STRING_CONTENT_PATTERN}(")|("{_STRING_CONTENT_PATTERN}")'


def parse_fields(
    df: DataFrame,
    json_col: str,
    expected_schema: StructType,
    output_col: str,
    spelled: Sequence[str] = (),
) -> DataFrame:
    """Parse `json_col` into the array `output_col`, with one token per top-level field in `expected_schema`.

    The array is null unless the input is exactly one strictly valid JSON object. A token is null if
    its field is null or missing. For duplicate keys, the last value is used.

    Most rows match the expected types, or have numbers in the string fields listed in `spelled`. These
    take a fast path that inserts markers by searching for literals. Only the remaining rows fall back
    to a regex that scans every character, which takes three times as long as the parse itself.
    """
    fast_path_df = df.withColumn(
        output_col,
        _from_json(
            _mark_strings(F.col(json_col), expected_schema, spelled), expected_schema
        ),
    )
    parsed_df = fast_path_df.withColumn(
        output_col, _extract_single_object(F.col(output_col))
    )

    string_refs = [
        f"{output_col}.`{field.name}`"
        for field in expected_schema
        if field.dataType == StringType()
    ]
    matches_schema = " AND ".join(
        [
            f"{output_col} IS NOT NULL",
            *(f"startswith({ref}, '{_MARKER}') IS NOT FALSE" for ref in string_refs),
        ]
    )
    field_refs = [f"{output_col}.`{name}`" for name in expected_schema.names]
    tokens_sql = ", ".join(
        ref if ref in string_refs else f"concat('{_BARE}', string({ref}))"
        for ref in field_refs
    )
    tokens = F.when(F.expr(matches_schema), F.expr(f"array({tokens_sql})")).otherwise(
        _parse_tokens_generic(F.col(json_col), expected_schema.names)
    )
    # The explode stops the optimizer from duplicating the parse expression in every downstream filter.
    return parsed_df.withColumn(output_col, tokens).withColumn(
        output_col, F.explode(F.array(output_col))
    )


def _from_json(text: Column, schema: StructType) -> Column:
    """Wrap the text in an array with a trailing sentinel element and parse it; see `_extract_single_object`."""
    element_schema = StructType([*schema, StructField("end_of_text", StringType())])
    wrapped_json = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"end_of_text":"{_MARKER}"}}]}}')
    )
    return F.from_json(
        wrapped_json,
        StructType()
        .add(_MARKER, ArrayType(element_schema))
        .add("corrupt", StringType()),
        _STRICT_JSON_OPTIONS,
    )


def _extract_single_object(parsed: Column) -> Column:
    """Return the struct parsed by `_from_json` if its input was exactly one object, otherwise null."""
    elements = parsed[_MARKER]
    has_sentinel = (F.size(elements) == 2) & (
        F.get(elements, 1)["end_of_text"] == _MARKER
    )
    return F.when(parsed["corrupt"].isNull() & has_sentinel, F.get(elements, 0))


def _mark_strings(text: Column, schema: StructType, spelled: Sequence[str]) -> Column:
    """Add markers to string values after a common key separator, and to unquoted values of the `spelled` fields.

    If a matched quote closes a string instead of opening one, the marker makes the parse fail.
    """
    if schema:
        separator = F.when(text.contains('": "'), '": "').otherwise('":"')
        text = F.replace(text, separator, F.concat(separator, F.lit(_TEXT)))
    for name in spelled:
        text = F.regexp_replace(
            text,
            f'"{re.escape(name)}"{_UNQUOTED_VALUE_PATTERN}',
            f'"{name}":"{_BARE}$1"',
        )
    return text


def _parse_tokens_generic(text: Column, field_names: Sequence[str]) -> Column:
    """Parse tokens from arbitrary input. Numbers and booleans, even nested ones, are wrapped in markers and quoted."""
    # A quote right after a word character can only close a string, so this never matches inside one.
    marked_json = F.regexp_replace(
        text, rf'"(?<=\w"){_UNQUOTED_VALUE_PATTERN}', f'":"{_MARKER}$1{_MARKER}"'
    )
    parsed = _from_json(
        marked_json,
        StructType([StructField(name, StringType()) for name in field_names]),
    )

    def to_token(value: Column) -> Column:
        type_prefix = F.when(value.startswith(_MARKER), _BARE).otherwise(_TEXT)
        return F.concat(
            type_prefix, F.regexp_replace(value, f'"{_MARKER}|{_MARKER}"?', "")
        )

    def extract_tokens(record: Column) -> Column:
        values = F.array(*[record[name] for name in field_names]).cast("array<string>")
        return F.when(record.isNotNull(), F.transform(values, to_token))

    # Binding the parse result to a lambda argument evaluates it only once, however often it is referenced.
    return F.transform(
        F.transform(F.array(parsed), _extract_single_object), extract_tokens
    )[0]


def as_text(token: Column) -> Column:
    """Return a string's content, or the JSON text of any other value. Numbers keep their original format."""
    return F.substr(token, F.lit(len(_TEXT) + 1))


def as_boolean(token: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(token.isin(_TRUE, _FALSE), token == _TRUE)


def is_number(token: Column) -> Column:
    """Return whether the value is a JSON number, or null if it is missing."""
    return token.startswith(_BARE) & ~token.isin(_TRUE, _FALSE)


def as_double(token: Column) -> Column:
    """Return the value if it is a finite JSON number, otherwise null."""
    return finite(F.when(is_number(token), as_text(token)).try_cast("double"))


def as_long(token: Column) -> Column:
    """Return the value if it is an integer-valued JSON number in any notation, otherwise null."""
    number = F.when(is_number(token), as_text(token)).try_cast("decimal(38, 18)")
    return F.when(number % 1 == 0, number.try_cast("bigint"))


def member_types(text: Column) -> Column:
    """Return an array with the `name` and JSON `type` of every top-level field in a valid JSON object.

    A duplicate key is listed once, with the type of its last value.
    """
    # Once string values are blanked, a value's type can be inferred from its first character.
    blanked_json = F.regexp_replace(text, _STRING_MEMBER_OR_STRING_PATTERN, "$1$2$3")
    members = F.map_entries(F.from_json(blanked_json, "map<string, string>"))
    return F.flatten(F.transform(F.array(members), _last_member_types))


def _last_member_types(members: Column) -> Column:
    keys = members["key"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), member["key"])

    def to_name_and_type(member: Column) -> Column:
        return F.struct(
            member["key"].alias("name"), _infer_json_type(member["value"]).alias("type")
        )

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.transform(
        F.when(has_duplicate_keys, F.filter(members, is_last_occurrence)).otherwise(
            members
        ),
        to_name_and_type,
    )


def _infer_json_type(blanked_value: Column) -> Column:
    return first_match(
        (blanked_value.isNull(), "null"),
        (blanked_value == "", "string"),
        (blanked_value.startswith("{"), "object"),
        (blanked_value.startswith("["), "array"),
        (blanked_value.isin("true", "false"), "boolean"),
        otherwise="number",
    )


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. This is safe because strict JSON allows them only as whitespace."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))
