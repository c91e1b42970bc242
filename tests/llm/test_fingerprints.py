import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from series_lake.llm import improbable_features
from series_lake.llm.fingerprints import (
    fingerprint_texts,
    fit_rarity_model,
    fingerprint_similarity,
)
from series_lake.llm.improbable_features import compute_digests, window_entropy
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df


def compute_entropy_levels(text):
    return window_entropy(np.frombuffer(text.encode(), np.uint8), 32).tolist()


def reference_digest(text, precedence):
    data = text.encode()
    ranks = [precedence[level] for level in compute_entropy_levels(text)]
    windows = (
        range(max(start, 0), min(start + 32, len(ranks)))
        for start in range(-31, len(ranks))
    )
    popularity = Counter(
        min(window, key=ranks.__getitem__) for window in windows if window
    )
    features = [
        data[offset : offset + 32]
        for offset in sorted(popularity)
        if popularity[offset] >= 8
    ] or [data] * bool(data)
    features = list(dict.fromkeys(features))
    bloom_filters = np.zeros((math.ceil(len(features) / 160), 2048), bool)
    for i, feature in enumerate(features):
        bloom_filters[
            i // 160,
            [
                xxhash.xxh3_64_intdigest(feature) >> 11 * probe & 2047
                for probe in range(5)
            ],
        ] = True
    return np.packbits(bloom_filters).tobytes()


def test_window_entropy_matches_shannon_entropy():
    data = (
        prose(1, 60) + "a" * 40 + "é😀" * 9 + "".join(map(chr, range(48, 90)))
    ).encode()
    window_counts = (Counter(data[i : i + 32]).values() for i in range(len(data) - 31))
    expected = [
        -sum(count / 32 * math.log2(count / 32) for count in counts) * 200
        for counts in window_counts
    ]
    assert compute_entropy_levels(data.decode()) == pytest.approx(expected, abs=1.001)


@pytest.mark.parametrize("segment_bytes", [50, 1 << 17])
def test_digests_match_reference_regardless_of_segment_size(monkeypatch, segment_bytes):
    monkeypatch.setattr(improbable_features, "_SEGMENT_BYTES", segment_bytes)
    precedence = np.random.default_rng(0).permutation(1001)
    texts = [prose(size, 40)[:size] for size in range(0, 130, 3)]
    texts += ["", "x" * 500, "ab cd " * 90, prose(0, 2000), "y" * 32]
    assert compute_digests(pa.array(texts), 32, 8, precedence).to_pylist() == [
        reference_digest(text, precedence) for text in texts
    ]


def test_rarest_entropy_level_ranks_first(spark):
    texts = [prose(seed, 300) for seed in range(9)]
    counts = Counter(level for text in texts for level in compute_entropy_levels(text))
    precedence = fit_rarity_model(documents(spark, enumerate(texts))).precedence
    assert sorted(counts, key=precedence.__getitem__) == sorted(
        counts, key=lambda level: (counts[level], -level)
    )


def test_similarity_approximates_text_overlap(spark):
    pairs = []
    for n_words in (150, 600, 20_000):
        text = prose(n_words, n_words)
        other = prose(n_words + 1, n_words)
        for overlap in (0, 0.3, 0.6, 1):
            prefix_length = int(overlap * len(text))
            pairs.append(
                (
                    float(overlap),
                    text,
                    text[:prefix_length] + other[: len(text) - prefix_length],
                )
            )
    pairs.append((1.0, prose(7, 300), prose(8, 100) + " " + prose(7, 300)))
    docs = make_df(spark, pairs, "share double, text string, other string")
    result = fingerprint_texts(docs, fit_rarity_model(docs), versus={"other": "other"})
    for row in result.withColumn(
        "reverse", fingerprint_similarity("other_fingerprint", "fingerprint")
    ).collect():
        assert row.reverse == row.near_other == pytest.approx(row.share, abs=0.15)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rarity_model = fit_rarity_model(docs)
    result = fingerprint_texts(docs, rarity_model, versus={"lang": "lang"}).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        assert row.fingerprint == reference_digest(
            row.text or "", rarity_model.precedence
        )
        assert row.near_lang == float(not row.text and not row.lang)
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert fingerprint_texts(docs, fit_rarity_model(docs)).collect() == []
