import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from series_lake.llm import parcels, queries, substring_dedup
from series_lake.llm.substring_dedup import remove_repeated_substrings, rolling_hashes
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    load_sample_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window_size):
    """Return ``(doc_id, n_words, n_removed, retained_text)`` for each row, computed by brute force."""
    tokenized_docs = [tuple(split_words(row[1])) for row in rows]
    window_counts = Counter(
        words[i : i + window_size]
        for words in tokenized_docs
        for i in range(len(words) - window_size + 1)
    )
    result = []
    for row, words in zip(rows, tokenized_docs):
        duplicate_starts = [
            i
            for i in range(len(words) - window_size + 1)
            if window_counts[words[i : i + window_size]] > 1
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        result.append(
            (
                row[0],
                len(words),
                len(removed_positions),
                " ".join(w for i, w in enumerate(words) if i not in removed_positions),
            )
        )
    return result


def summary(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    ]


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**32, 50, dtype=np.uint32)
    modulus, base = 4294967291, 2654435761
    expected = [
        sum(int(v) * base ** (6 - k) for k, v in enumerate(values[i : i + 7])) % modulus
        for i in range(44)
    ]
    assert rolling_hashes(values, 7, modulus, base).tolist() == expected


def test_removes_maximal_intervals_and_preserves_remaining_whitespace(spark):
    rows = [(1, "  x\ta b\nc d  y\n\nz"), (2, "a b c - b c d")]
    actual = {
        row.doc_id: row
        for row in remove_repeated_substrings(documents(spark, rows), 3).collect()
    }
    assert (actual[1].text, actual[1].removed_words) == ("  x\ty\n\nz", [(1, 5)])
    assert (actual[2].text, actual[2].removed_words) == ("- ", [(0, 3), (4, 7)])


@pytest.mark.parametrize("window", [1, 6])
def test_dedup_matches_brute_force_on_random_texts(spark, window):
    rng = random.Random(window)
    fragments = ["a ", "A\n", "b\t ", "é\u00a0 ", "c\x0b"]
    rows = [
        (7 * doc_id - 300, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for doc_id in range(150)
    ]
    actual = remove_repeated_substrings(documents(spark, rows), window).collect()
    assert_same_rows(summary(actual), reference_substring_dedup(rows, window))


def test_window_packing_round_trips_keys_and_positions():
    rng = np.random.default_rng(0)
    keys = rng.choice([-(2**63), -1, 0, 0, 0, 127, 128, 2**63 - 1], 3000)
    windows = parcels.Windows(
        keys,
        rng.integers(2**31, size=3000) >> rng.integers(31, size=3000),
        keys.view(np.uint64),
    )
    (unpacked,) = parcels.unpack_windows(
        [parcels.pack_windows(windows, rng.integers(700, size=3000))]
    )
    assert sorted(zip(*unpacked)) == sorted(zip(*windows))


def test_handles_high_frequency_passage_with_buckets_split_across_chunks(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BATCH", 4000)
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(parcels, "_PORTION_BYTES", 3000)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (i, f"{prose(i, 20)} {prose(-1000, 50) if i % 4 else ''} {prose(i + 500, 30)}")
        for i in range(300)
    ]
    rows += [(1000 + doc_id, text) for doc_id, text in rows[::20]]
    assert_same_rows(
        summary(remove_repeated_substrings(documents(spark, rows)).collect()),
        reference_substring_dedup(rows, 35),
    )


def test_query_matches_brute_force(spark, data_root):
    expected = reference_substring_dedup(
        load_sample_documents(data_root / "sf0.01"), 35
    )
    digests = [
        (*counts, hashlib.sha256(retained_text.encode()).hexdigest())
        for *counts, retained_text in expected
    ]
    assert_same_rows(queries.substring_dedup(spark, str(data_root / "sf0.01")), digests)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    actual = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    assert_same_rows(
        summary(actual), reference_substring_dedup(make_edge_case_rows(), 35)
    )
    assert sum(row.text is None for row in actual) == 2
    assert_conflicting_columns_preserved(actual)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
