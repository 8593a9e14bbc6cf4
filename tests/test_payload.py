"""Test JSON parsing against Python's standard library parser. The malformed bodies are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from refundery.functions.outcomes import classify_call
from refundery.functions.payload import is_empty_json, is_json, parse_records
from refundery.schemas import SERVICE_RECORD
from tests.compare import evaluate_column_function

INVALID = object()

SCALARS = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "0.0",
    "12",
    "-7",
    "1.5",
    "9223372036854775808",
    '""',
    '"12"',
    '"~x"',
    '"a\\"b\\\\"',
    '"\\u00e7\\n"',
    '"{\\"ni\\":\\"1\\"}"',
    '"[1]"',
    '"$1"',
    '":"',
]
JSON_EDGE_CASES = [
    "",
    " ",
    "[",
    "[]]",
    "[] []",
    "1,2",
    "{},{}",
    '[],"x":1',
    "[1,]",
    '{"a":1,}',
    "{'a':1}",
    "{a:1}",
    "NaN",
    "[-Infinity]",
    '[{"a":NaN}]',
    '[{"a":"\\q"}]',
    '[{"a":"\t"}]',
    '[{"a":01}]',
    "[{}] x",
    "[{}],[{}]",
    "[{}]]}",
    "01",
    "+1",
    ".5",
    "0.",
    "nul",
    "None",
    '["\t"]',
    '["\\q"]',
    "\N{BOM}[]",
    "[]\N{NO-BREAK SPACE}",
    "/**/[]",
    "[\f]",
]


def random_json(rng: random.Random, data_type: DataType) -> str:
    """Generate JSON that mostly matches the schema, with some type mismatches, duplicate keys and unknown keys."""
    if rng.random() < 0.1:
        return rng.choice(
            [*SCALARS, "[]", "{}", '[1,"a",{"b":null}]', '{"z":"~","a":[[]]}']
        )
    separator = rng.choice([",", " ,\n"])
    if isinstance(data_type, ArrayType):
        return (
            "["
            + separator.join(
                random_json(rng, data_type.elementType) for _ in range(rng.randrange(4))
            )
            + "]"
        )
    if isinstance(data_type, StructType):
        members = (
            f'"{rng.choice([field.name] * 9 + [field.name.upper()])}": {random_json(rng, field.dataType)}'
            for field in rng.choices(
                data_type.fields, k=rng.randrange(len(data_type) + 2)
            )
        )
        return "{" + separator.join(members) + "}"
    return rng.choice(SCALARS if isinstance(data_type, StringType) else ["5", "null"])


def corrupt_body(rng: random.Random, body: str) -> str:
    """Return the body with one character deleted or inserted at a random position."""
    position = rng.randrange(2, len(body))
    return body[:position] + rng.choice(
        [body[position + 1 :], rng.choice('[]{}",:\\') + body[position:]]
    )


@pytest.fixture(scope="module")
def bodies() -> list[str | None]:
    rng = random.Random(1)
    schemas = [ArrayType(SERVICE_RECORD)] * 3 + [SERVICE_RECORD]
    valid = [
        rng.choice(["", "", "\n "]) + random_json(rng, rng.choice(schemas))
        for _ in range(2000)
    ]
    truncated = [body[: rng.randrange(len(body))] for body in valid[:300]]
    corrupted = [
        corrupt_body(rng, body) for body in valid[:1500] if body.startswith("[{")
    ]
    long_string = json.dumps({"situacao": '\\"' * 100_000})
    return [
        None,
        " [ ] ",
        "{\n}",
        "0e5",
        long_string,
        *SCALARS,
        *JSON_EDGE_CASES,
        *valid,
        *truncated,
        *corrupted,
    ]


def parse_json(body: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def coerce_to_type(value: object, data_type: DataType) -> object:
    match data_type, value:
        case StructType(), dict():
            return {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType(), list():
            return [coerce_to_type(element, data_type.elementType) for element in value]
        case StringType(), str() | None:
            return value
        case StringType(), _:
            return json.dumps(value, separators=(",", ":"))
        case LongType(), int() if not isinstance(value, bool) and abs(value) < 2**63:
            return value
    return None


def expected_records(body: str | None) -> list[dict] | None:
    document = parse_json(body)
    if not isinstance(document, dict | list):
        return None
    elements = enumerate(
        [document] if isinstance(document, dict) else document, start=1
    )
    return [
        {"record_no": position, "record": coerce_to_type(element, SERVICE_RECORD)}
        for position, element in elements
        if element is None or isinstance(element, dict)
    ]


def test_only_standard_json_is_valid(spark, bodies):
    for body, is_valid in zip(bodies, evaluate_column_function(spark, is_json, bodies)):
        assert is_valid == (parse_json(body) is not INVALID), body


def test_is_empty_json_matches_falsy_values(spark, bodies):
    for body, is_empty in zip(
        bodies, evaluate_column_function(spark, is_empty_json, bodies)
    ):
        assert bool(is_empty) == (not parse_json(body)), body


def test_parse_records_drops_only_values_incompatible_with_schema(spark, bodies):
    for body, records in zip(
        bodies,
        evaluate_column_function(
            spark, lambda body: parse_records(body, SERVICE_RECORD), bodies
        ),
    ):
        assert records == expected_records(body), body


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    values = [
        "1.50",
        "1e3",
        "-0.10E-2",
        '[2.50,"1.50",7]',
        '{"a":0.12345678901234567890}',
    ]
    bodies = [
        f'[{{"rate": 1.0, "tipoCredito": "#1.50", "situacao": {value}}}]'
        for value in values
    ]
    records = evaluate_column_function(
        spark, lambda body: parse_records(body, SERVICE_RECORD)[0]["record"], bodies
    )
    assert [(record["tipoCredito"], record["situacao"]) for record in records] == [
        ("#1.50", value) for value in values
    ]


def test_classify_call_checks_status_before_body(spark):
    calls = [
        (None, "[1]", "transport_error"),
        (412, "[1]", "precondition_failed"),
        (400, "[]", "http_error"),
        (200, None, "not_json"),
        (200, "<html>", "not_json"),
        (200, " { } ", "empty"),
        (399, "[[]]", "with_data"),
    ]
    df = spark.createDataFrame(calls, "status int, body string, expected string")
    assert df.filter(~classify_call().eqNullSafe(F.col("expected"))).collect() == []
