"""Tests for PII detection. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

from series_lake.llm import queries
from series_lake.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PII_KINDS = ("email", "ip", "card", "phone")


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def is_luhn_valid(value):
        doubled = [
            2 * digit if i % 2 else digit
            for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return sum(digit - 9 * (digit > 9) for digit in doubled) % 10 == 0

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_discovered_entities(spark, texts, config=BootstrapConfig()):
    rows = find_personal_data(documents(spark, enumerate(texts)), config).collect()
    return {
        (s.kind, texts[row.doc_id][s.start : s.end])
        for row in rows
        for s in row.spans
        if s.kind not in PII_KINDS
    }


def test_seed_spans_match_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789....  --++@@()_é٣a\n",
        "255",
        "256",
        "0007",
        "1.2",
        "4111 1111",
        "11111111",
        "a.b",
        "x@y.z",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(1500)]
    actual = find_personal_data(documents(spark, rows)).collect()
    seed_spans = {
        row.doc_id: [span[:3] for span in row.spans if span.kind in PII_KINDS]
        for row in actual
    }
    assert seed_spans == {doc_id: reference_spans(text) for doc_id, text in rows}
    assert {span[0] for spans in seed_spans.values() for span in spans} == set(
        PII_KINDS
    )


def test_bootstrapping_discovers_new_entities_over_multiple_passes(spark):
    local_numbers = [f"020 7946 01{i:02d}" for i in range(12)]
    texts = [f"Please ring me on +44 20 7946 0{i:03d}" for i in range(90)]
    texts += [f"write to user{i}@mail.example" for i in range(9)] + [
        "Or write to ann_lee@intranet, 😀"
    ]
    texts += [f"😀 Ring me on {number}." for number in local_numbers]
    texts += [f"Night line: {number}" for number in [*local_numbers, "555-0199"]]
    texts += [f"It costs about 12{i:04d} euros" for i in range(40)] + [
        "Ring me on Monday"
    ]

    first_pass = {("phone_like", number) for number in local_numbers} | {
        ("email_like", "ann_lee@intranet")
    }
    assert (
        collect_discovered_entities(spark, texts, BootstrapConfig(max_passes=1))
        == first_pass
    )
    assert collect_discovered_entities(spark, texts) == first_pass | {
        ("phone_like", "555-0199")
    }


def test_bootstrapping_converges_on_long_pattern_chain(spark):
    # Each context pattern is one seed below the acceptance threshold until the previous pattern discovers a number.
    numbers = [f"555-01{hop:02d}" for hop in range(6)]
    texts = []
    for hop, (word, known_number, new_number) in enumerate(
        zip("abcdef", ["+44 20 7946 0999", *numbers], numbers)
    ):
        seeds = [f"+44 20 7946 0{hop}{i:02d}" for i in range(4)]
        texts += [
            f"desk {word} {number}" for number in [*seeds, known_number, new_number]
        ]
    actual = collect_discovered_entities(spark, texts)
    assert len(actual) == len(numbers)
    assert actual == {("phone_like", number) for number in numbers}


def test_rejects_generic_patterns_and_patterns_supported_only_by_duplicates(spark):
    texts = [f"it is +1 202 555 01{i:02d}" for i in range(8)] + [
        f"it is {10**6 + i}" for i in range(30)
    ]
    texts += ["dial now +1 202 555 0100"] * 200 + ["dial now 1234567"]
    assert collect_discovered_entities(spark, texts) == set()


def test_rejects_low_selectivity_patterns(spark):
    texts = [f"one of the user{i}@mail.example" for i in range(9)] + [
        "most of the covid19 cases"
    ]
    texts += ["the end of the day and the rest of the week " * 5000]
    assert collect_discovered_entities(
        spark, texts, BootstrapConfig(min_selectivity=0)
    ) == {("email_like", "covid19")}
    assert collect_discovered_entities(spark, texts) == set()


def test_query_matches_brute_force(spark, data_root):
    expected = []
    for doc_id, text, *_ in load_sample_documents(data_root / "sf0.01"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, PII_KINDS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(
        queries.personal_data_report(spark, str(data_root / "sf0.01")), expected
    )


def test_handles_edge_case_rows_and_very_long_tokens(spark):
    long_text = f"{'a' * 200_000} {'7' * 200_000} {'a.' * 100_000} {'0' * 9000}1.2.3.4 a@b.example"
    rows = [
        *make_edge_case_rows(),
        (None, "at 10.0.0.1"),
        (None, "at 10.0.0.1"),
        (50, long_text),
    ]
    actual = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [(row[0], []) for row in make_edge_case_rows()] + [
        (None, ["ip"]),
        (None, ["ip"]),
        (50, ["email", "ip"]),
    ]
    assert_same_rows(
        [(row.doc_id, [span.kind for span in row.spans]) for row in actual], expected
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
