import random

import pytest

from series_lake.llm import queries
from series_lake.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan


def reference_line_dedup(rows, window=3):
    seen, result = set(), []
    for doc_id, text, *_ in sorted(rows):
        lines = text.split("\n") if text else []
        non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed_indices = set()
        for start in range(len(non_blank_indices) - window + 1):
            passage = tuple(lines[i] for i in non_blank_indices[start : start + window])
            if passage in seen:
                removed_indices.update(non_blank_indices[start : start + window])
            seen.add(passage)
        for prev_index, next_index in zip(non_blank_indices, non_blank_indices[1:]):
            if prev_index in removed_indices and next_index in removed_indices:
                removed_indices.update(range(prev_index, next_index))
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, text and deduped_text, len(lines), len(removed_indices)))
    return result


def test_keeps_first_occurrence_and_merges_overlapping_windows(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (3, "top\n\nb\n \nc\nd\n\nend"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert result[1].text == "a\nb\nc\nd"
    assert (result[2].text, result[2].removed_lines) == ("x\ny\na\nb", [(1, 5)])
    assert (result[3].text, result[3].removed_lines) == ("top\n\n\nend", [(2, 6)])


@pytest.mark.parametrize("window", [1, 3])
def test_matches_reference_on_random_lines(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "a ", "é", "", " \r"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(120)
    ]
    result = remove_repeated_lines(documents(spark, rows), window)
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed_lines"),
        reference_line_dedup(rows, window),
    )


def test_query_matches_reference_without_python_udfs(spark, data_root):
    result = queries.line_dedup(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        result, reference_line_dedup(load_sample_documents(data_root / "sf0.01"))
    )
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text) for row in result],
        [row[:2] for row in make_edge_case_rows()],
    )
    assert_conflicting_columns_preserved(result)


def test_orders_null_ids_last_and_keeps_one_occurrence_for_duplicate_ids(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc\nx"), (7, "a\nb\nc\ny")]
    result = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(
        result.select("doc_id", "n_removed_lines"), [(None, 3), (7, 0), (7, 3)]
    )


def test_deduplicates_document_with_many_lines(spark):
    unique_text = "\n".join(map(str, range(100_000)))
    (row,) = remove_repeated_lines(
        documents(spark, [(1, f"{unique_text}\n{unique_text}")])
    ).collect()
    assert row.text == unique_text


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
