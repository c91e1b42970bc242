"""Fuzz test the parsers against pure-Python references on thousands of randomly mutated synthetic inputs."""

import json
import random
import re
from decimal import Decimal

from series_lake.operators.population_documents import normalize_json, parse_documents
from series_lake.operators.series_files import parse_lines
from tests.support import assert_same_rows, make_df

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?"
SEED_LINES = [
    "AB1   \t2019\tQ01\t  -12.5\tP",
    "series_id year period",
    "a 2.019e3 M13 +Inf x y",
    "7 1 A NaN",
]
SEED_DOCUMENTS = [
    '{"data": [{"Year": 2019, "Population": 1.5e3}, null, {"year": "20", "YEAR": 3}], "n": "a\\"]"}',
    '[{"Population": "-7.9", "Year": [1]}, "{\\"Year\\": 1}", true]',
    '{"Year":\n-0.5,"population":10,"\\u00e9\\\\":{"data":[]}}',
]


class JsonObjectPairs(list):
    """The key-value pairs of a JSON object."""


def mutate_inputs(seed_inputs, alphabet, count):
    rng, mutated_inputs = random.Random(11), set()
    while len(mutated_inputs) < count:
        text = rng.choice(seed_inputs)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *alphabet])
                + text[offset + rng.choice([0, 1, 1, 3]) :]
            )
        mutated_inputs.add(text)
    return sorted(mutated_inputs)


def matches(pattern, text):
    return isinstance(text, str) and re.fullmatch(
        rf"\s*({pattern})\s*", text, re.ASCII | re.IGNORECASE
    )


def parse_integer(text, bits):
    is_valid = matches(DECIMAL_PATTERN, text) and -(2 ** (bits - 1)) - 1 < Decimal(
        text
    ) < 2 ** (bits - 1)
    return int(Decimal(text)) if is_valid else None


def load(text):
    """Parse JSON, keeping numbers as strings. Return the ``ValueError`` class if the text is not standard JSON."""
    try:
        return json.loads(
            text,
            object_pairs_hook=JsonObjectPairs,
            parse_int=str,
            parse_float=str,
            parse_constant=int,
        )
    except ValueError:
        return ValueError


def extract_records(value):
    if isinstance(value, JsonObjectPairs):
        value = next((member for name, member in value if name == "data"), [value])
    return value if type(value) is list else []


def field(record, field_name):
    members = record if isinstance(record, JsonObjectPairs) else []
    return next((value for name, value in members if name.lower() == field_name), None)


def test_fuzzed_lines_match_reference_parser(spark):
    lines = mutate_inputs(
        SEED_LINES, " \t\x0b\x0c\x1c\x00\u00a0\u0085.,+-eEdfx019٣é", 8000
    )
    expected = []
    for line in lines:
        series_id, year, period, value, footnote = (
            re.findall(r"\S+", line, re.ASCII) + [None] * 5
        )[:5]
        if re.match("[A-Za-z0-9]", line) and series_id != "series_id":
            parsed_value = (
                float(value)
                if matches(f"{DECIMAL_PATTERN}|nan|[+-]?inf(inity)?", value)
                else None
            )
            expected.append(
                (
                    line,
                    series_id,
                    period,
                    parse_integer(year, 32),
                    parsed_value,
                    footnote,
                )
            )
    assert_same_rows(
        parse_lines(make_df(spark, zip(lines, lines), "id string, line string")),
        expected,
    )


def test_fuzzed_documents_match_reference_parser(spark):
    documents = mutate_inputs(SEED_DOCUMENTS, " \n\t\x0c\"'\\/[]{},:.+-eEu019aé", 8000)
    parsed_by_document = {document: load(document) for document in documents}
    assert (
        500
        < sum(value is not ValueError for value in parsed_by_document.values())
        < 7500
    )

    expected = [
        (
            document,
            parse_integer(field(record, "year"), 32),
            parse_integer(field(record, "population"), 64),
        )
        for document, value in parsed_by_document.items()
        for record in extract_records(value)
    ]
    contents_df = make_df(spark, zip(documents, documents), "id string, content string")
    assert_same_rows(parse_documents(contents_df), expected)

    normalized_rows = normalize_json(
        contents_df.selectExpr("id", "binary(content) AS body")
    ).collect()
    assert {
        row.id: load(row.document or "") for row in normalized_rows
    } == parsed_by_document
