import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from series_lake.llm import queries
from series_lake.llm.quality import assess_quality, drop_low_quality
from series_lake.llm.text_measures import (
    compute_token_metrics,
    detect_dominant_scripts,
    compute_surface_counts,
)
from series_lake.llm.tokens import Vocabulary, resolve_vocabulary_path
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

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_surface_counts_match_brute_force_on_random_texts():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaé#|😀\xa0    \n\n\n\r\x0b", k=rng.randint(0, 80)))
        for _ in range(2000)
    ]
    actual = zip(
        *(
            values.tolist()
            for values in compute_surface_counts(pa.array(texts)[3:]).values()
        )
    )
    assert list(actual) == [reference_counts(text)[:5] for text in texts[3:]]


def test_token_metrics_match_sentencepiece():
    path = resolve_vocabulary_path("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    text = "the cat and the dog and the ༺ᚠ༻ bird"
    token_ids = tokenizer.encode(text)
    n_equal_pairs = sum(count * (count - 1) for count in Counter(token_ids).values())
    metrics = compute_token_metrics(pa.array(["", text]), [Vocabulary.load(path)])
    assert metrics["chars_per_token"].to_pylist() == [None, len(text) / len(token_ids)]
    assert (
        metrics["byte_fallback_share"][1].as_py()
        == sum(tokenizer.is_byte(token_ids)) / len(token_ids)
        > 0
    )
    n_pairs = len(token_ids) * (len(token_ids) - 1)
    assert metrics["token_entropy"][1].as_py() == pytest.approx(
        math.log2((n_pairs + 1) / (n_equal_pairs + 1))
    )


def test_detects_dominant_scripts():
    texts = pa.array(["déjà vu", "это не test", "漢字漢字 ab", "12 ?!", ""])
    assert detect_dominant_scripts(texts).to_pylist() == [
        "LATIN",
        "CYRILLIC",
        "CJK",
        "NONE",
        "NONE",
    ]


def test_query_has_exact_counts_and_agrees_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    report_by_id = {
        row.doc_id: row
        for row in queries.quality_report(spark, str(data_dir)).collect()
    }
    expected = [
        (doc_id, *reference_counts(text))
        for doc_id, text, *_ in load_sample_documents(data_dir)
    ]
    assert_same_rows([row[:7] for row in report_by_id.values()], expected)
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    labels = [
        label for label in labels if not report_by_id[label["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        matches = [
            report_by_id[label["doc_id"]].kept == quality
            for label in labels
            if label["quality"] == quality
        ]
        assert sum(matches) >= 0.98 * len(matches) > 0


def test_thresholds_are_per_script_and_robust_to_near_duplicates(spark):
    rng = random.Random(1)

    def make_random_text(min_codepoint, max_codepoint):
        words = (
            "".join(
                chr(rng.randint(min_codepoint, max_codepoint))
                for _ in range(rng.randint(2, 4))
            )
            for _ in range(80)
        )
        return " ".join(words)

    # The low-quality documents are synthetic, deliberately corrupted text.
    spam = " ".join(f"{word} |" for word in split_words(prose(999, 300)))
    low_quality = [
        f"{prose(998, 200)} {make_random_text(0x16A0, 0x16EA)}",
        " ".join(f"{rng.getrandbits(64):x}" for _ in range(80)),
    ]
    low_quality += [f"{spam} {number}" for number in range(150)]
    clean = [prose(seed, 60 + 5 * seed) for seed in range(60)] + [
        make_random_text(0x4E00, 0x9FA5) for _ in range(25)
    ]
    filtered_df = drop_low_quality(
        documents(spark, enumerate(clean + low_quality)), queries.quality_rules()
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean))
    )


def test_thresholds_are_robust_when_one_third_of_documents_are_distinct_outliers(spark):
    clean = [prose(seed, 200) for seed in range(80)]
    # The low-quality documents are synthetic, deliberately corrupted text.
    low_quality = [" | ".join(split_words(prose(seed, 200))) for seed in range(80, 120)]
    rows = [
        *enumerate(clean + low_quality),
        (-1, clean[0], "rare"),
        (-2, low_quality[0], "rare"),
    ]
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(
            documents(spark, rows), queries.quality_rules()
        ).collect()
    }
    assert len(retained_ids & set(range(80, 120))) == 0
    assert retained_ids == set(range(-1, 80))


def test_rare_script_is_validated_against_declared_language(spark):
    rng = random.Random(2)

    def make_random_text(min_codepoint, max_codepoint):
        return " ".join(
            "".join(chr(rng.randint(min_codepoint, max_codepoint)) for _ in range(3))
            for _ in range(80)
        )

    # Synthetic data: Runic characters simulate garbled text, and random CJK characters simulate Chinese.
    clean = [(seed, prose(seed, 200), "en") for seed in range(30)]
    clean += [
        (30, make_random_text(0x4E00, 0x9FA5), "zh"),
        (31, make_random_text(0x4E00, 0x9FA5), None),
    ]
    clean += [(seed, prose(seed, 200), None) for seed in range(32, 60)]
    low_quality = [
        (doc_id, make_random_text(0x16A0, 0x16EA), "en") for doc_id in range(60, 65)
    ]
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(
            documents(spark, clean + low_quality), queries.quality_rules()
        ).collect()
    }
    assert len(retained_ids & set(range(60, 65))) == 0
    assert retained_ids == set(range(60))


@pytest.mark.parametrize("n_dumps", [3, 25])
def test_rejects_texts_without_letters_regardless_of_count(spark, n_dumps):
    rng = random.Random(3)
    # Synthetic documents that contain only numbers.
    numeric_texts = [
        " ".join(str(rng.getrandbits(20)) for _ in range(80)) for _ in range(n_dumps)
    ]
    actual = assess_quality(
        documents(spark, enumerate(numeric_texts)), queries.quality_rules()
    ).collect()
    assert sum(row.kept for row in actual) == 0
    assert [(row.base_failed, row.out_of_band) for row in actual] == [
        (False, ["script"])
    ] * n_dumps


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (30, " " * 1_200_000 + "x")]
    docs = with_conflicting_columns(documents(spark, rows))
    counts_df = assess_quality(docs, queries.quality_rules()).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(counts_df, [(row[0], *reference_counts(row[1])) for row in rows])
    retained_rows = drop_low_quality(docs, queries.quality_rules()).collect()
    assert_same_rows(
        [row[:2] for row in retained_rows],
        [row[:2] for row in rows if not reference_counts(row[1])[-1]],
    )
    assert_conflicting_columns_preserved(retained_rows)


def test_empty_table(spark):
    assert (
        drop_low_quality(documents(spark, []), queries.quality_rules()).collect() == []
    )
