"""Tests that strict JSON parsing matches Python's parser on valid, edge-case and malformed input."""

import json
import random

import pytest
from pyspark.sql import functions as F

from remitlake.functions.json_text import member_types
from remitlake.operators.records import parse_payments
from tests.compare import sort_rows, collect_sorted_rows

# Synthetic inputs that are deliberately malformed or easy to misparse.
JSON_EDGE_CASES = [
    "",
    " {} ",
    "{}",
    "null",
    '{"city": ":", "amount": ": "}',
    '{"city": "a\\": ", "other": [":"]}',
    '{"city" : "a", "amount":  "5", "is_fraud" :"true"}',
    '{"is_fraud": "", "fraud_score": "NaN", "original_index": ""}',
    '{"city": -0, "amount": {"amount":1.50}}',
    '{"amount": 1,}',
    '{"amount": 1}\n{"amount": 2}',
    '{"amount"\f: 1}',
    '{"amount": "", "city": "null"}',
    '{"city": "\\"", "amount": "true"}',
    '{"city": "a"} trailing',
    '{"city": "a"}{"city": "b"}',
    '{"city": "a"},{"end_of_text": "x"}]}',
    '{"city": "a"}]',
    '[{"city": "a"}]',
    '{"city": "raw\ttab"}',
    '{"other": "\\x"}',
    '{"amount": 01}',
    '{"amount": 1.}',
    '{"amount": +1}',
    '{"amount": -}',
    '{"amount": Infinity}',
    '{"amount": truex}',
    "{1: 2}",
    '\ufeff{"amount": 1}',
    '{"amount": 500.00, "city": 1.50e3}',
    '{"amount"\n:\t-0, "city": true}',
    '{"amoun\\u0074": 7.10}',
    '{"amount": 1, "amount": "2"}',
    '{"amount": "1", "amount": null}',
    '{"Amount": 1, "client": {"amount": 2, "amount": 3}}',
    '{"city": "x\\": 5", "amount": ": 6"}',
    '{"city": "ends in \\\\", "amount": 6}',
    '{"city": {"zone":1.50,"open":[true]}}',
    '{"is_fraud": "true", "fraud_score": "1.5", "original_index": "3"}',
    '{"is_fraud": true, "fraud_score": 1e999, "original_index": 3.0}',
    '{"is_fraud": 1, "fraud_score": -2, "original_index": 3.5}',
    '{"original_index": 9223372036854775808, "fraud_score": false}',
    '{"city": "' + "\\n" * 200_000 + '", "amount": 5}',
    '{"": null, "price (INR)": 4, "नाम": [], "text": "{", "list": "[", "flag": "true"}',
]


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def spelled(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{spelled(item)}" for key, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(spelled, value)) + "]"
    return str(value) if isinstance(value, RawJsonNumber) else json.dumps(value)


def expected_row(text: str) -> tuple:
    fields = parse_json_object(text)
    field_names = ("city", "amount", "is_fraud", "fraud_score", "original_index")
    city, amount, label, score, index = map((fields or {}).get, field_names)
    is_valid_long = (
        isinstance(index, RawJsonNumber)
        and float(index).is_integer()
        and abs(float(index)) < 2**63
    )
    return (
        text,
        fields is None,
        *(
            value if value is None or type(value) is str else spelled(value)
            for value in (city, amount)
        ),
        isinstance(amount, RawJsonNumber),
        label if isinstance(label, bool) else None,
        (
            float(score)
            if isinstance(score, RawJsonNumber) and abs(float(score)) < float("inf")
            else None
        ),
        int(float(index)) if is_valid_long else None,
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return the handwritten cases plus fuzzed nested and flat records with up to three random edits each."""
    rng = random.Random(3)
    nested_json = '{"city": "a\\"b", "amount": 12.50, "is_fraud": true, "extra": {"n": [1, "x"]}, "fraud_score": -1e2}'
    flat_json = '{"original_index": 70, "amount": 12.50, "status":null,"city": "ō", "is_fraud": true, "fraud_score": -1e2}'
    fuzzed_inputs = []
    for valid_json in [nested_json] * 4000 + [flat_json] * 4000:
        characters = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(characters))
            characters[position : position + rng.randrange(2)] = rng.choice(
                ["", *'"\\{}[]:, 0.e-t\n']
            )
        fuzzed_inputs.append("".join(characters))
    return [*JSON_EDGE_CASES, flat_json, *fuzzed_inputs]


def test_parsed_fields_match_python_parser(spark, texts):
    parsed_df = parse_payments(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    columns = (
        "city",
        "amount",
        "amount_is_number",
        "is_fraud",
        "fraud_score",
        "original_index",
    )
    assert collect_sorted_rows(parsed_df, "text", "is_corrupt", *columns) == sort_rows(
        map(expected_row, texts)
    )


def test_member_types_match_python_parser(spark, texts):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    valid_inputs = [text for text in texts if parse_json_object(text) is not None]
    df = spark.createDataFrame([(text,) for text in valid_inputs], "text string")
    expected = [
        (text, key, type_names[type(value)])
        for text in valid_inputs
        for key, value in parse_json_object(text).items()
    ]
    assert collect_sorted_rows(
        df.select("text", F.inline(member_types(F.col("text"))))
    ) == sort_rows(expected)
