import base64
import random
import subprocess
import sys
import zlib
from collections import defaultdict
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from series_lake.llm import packing_plan, queries, tokens
from series_lake.llm.packing import assemble_sequences, pack_chunks
from series_lake.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_patterns,
)
from series_lake.llm.tokens import Vocabulary, resolve_vocabulary_path
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoder(name):
    path = resolve_vocabulary_path(name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def expected_pieces(rows):
    encode = make_tiktoken_encoder("byte_bpe_50k.json")
    for doc_id, text, *_ in rows:
        token_ids = np.array([*encode(text or ""), 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def get_sequence_sizes(packed_rows, capacity):
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"]
)
def test_per_word_encoding_matches_reference_tokenizers(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 60_000)
    rng = random.Random(0)
    fragments = [
        *"      \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000▁'''.,<>1éß×Ωж漢😀\u0301\0"
    ]
    fragments += ["<|endoftext|>", "<s>", "'ll", "2024"]
    fragments += 3 * "the The ing tion s t un e a qu xyz".split() + [" "] * 9
    vocabulary = Vocabulary.load(resolve_vocabulary_path(name))
    encode = make_tiktoken_encoder(name)
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(400)
        ]
        texts.append(
            "".join(
                f" a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x600)
            )
        )
        token_ids, offsets = vocabulary.encode(pa.array(texts)[1:])
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
            encode(text) for text in texts[1:]
        ]


def test_fit_repeats_reproduces_histogram_of_full_patterns():
    patterns = enumerate_full_patterns(np.ones(65))
    assert len(patterns) == len(
        {(64 - a - b, a, b) for a in range(65) for b in range(a + 1) if 64 - a - b >= a}
    )
    histogram = np.bincount(
        patterns[np.random.default_rng(0).integers(len(patterns), size=90_000)].ravel()
    )
    histogram[0] = 0
    repeats = fit_repeats(patterns, histogram)
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 2 * 64
    assert np.bincount(patterns.ravel(), np.repeat(repeats, 3))[1:] == pytest.approx(
        histogram[1:], abs=1
    )
    assert sum(pattern.repeats for pattern in plan_patterns(histogram)) <= 90_003


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 1000, 2000
    assert sum(pattern.repeats for pattern in plan_patterns(histogram)) == 1000
    assert sum(pattern.repeats for pattern in best_fit_decreasing(histogram)) > 1100


@pytest.mark.parametrize("scale", [2, 1000, 10**11])
@pytest.mark.parametrize(
    "lengths", [slice(1, 129), slice(1, 9), slice(70, 129), slice(40, 50)]
)
def test_plan_assigns_every_chunk_exactly_once(scale, lengths):
    histogram = np.zeros(129, np.int64)
    histogram[lengths] = np.random.default_rng(scale).integers(
        scale, size=len(histogram[lengths])
    )
    for length_counts, repeats in plan_patterns(histogram):
        assert (
            repeats > 0
            and sum(length * count for length, count in length_counts) <= 128
        )
        for length, count in length_counts:
            histogram[length] -= repeats * count
    assert not histogram.any()


def test_plan_buckets_lengths_for_large_capacity(monkeypatch):
    monkeypatch.setattr(packing_plan, "_MOST_CLASSES", 100)
    histogram = np.concatenate(
        ([0], np.random.default_rng(0).integers(1000, size=1003))
    )
    min_sequences = histogram @ np.arange(1004) / 1003
    patterns = plan_patterns(histogram)
    for length_counts, repeats in patterns:
        assert sum(length * count for length, count in length_counts) <= 1003
        for length, count in length_counts:
            histogram[length] -= repeats * count
    assert (
        not histogram.any()
        and sum(pattern.repeats for pattern in patterns) < 1.02 * min_sequences
    )


def test_query_matches_reference_tokenizer_and_packs_efficiently(spark, data_root):
    packed_rows = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    expected = [
        (*fields, zlib.crc32(ids))
        for *fields, ids in expected_pieces(load_sample_documents(data_root / "sf0.01"))
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sizes = get_sequence_sizes(packed_rows, 1024)
    assert len(sizes) <= 1.02 * sum(sizes) / 1024


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (20, " a" * 1023),
        (21, " a" * 1024),
        (22, " a" * 2047),
    ]
    packed_df = pack_chunks(
        queries.build_training_chunks(with_conflicting_columns(documents(spark, rows)))
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    get_sequence_sizes(packed_rows, 1024)
    unpacked_rows = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_same_rows(unpacked_rows, expected_pieces(rows))


def test_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    chunks = make_df(
        spark,
        [(length, "old") for length in (3, 7, 5, 5, 10)],
        "length int, offset string",
    )
    packed_rows = pack_chunks(with_conflicting_columns(chunks), 10).collect()
    assert get_sequence_sizes(packed_rows, 10) == [10, 10, 10]
    assert_conflicting_columns_preserved(packed_rows)
    result = pack_chunks(make_df(spark, [(None,), (0,), (11,), (4,)], "length int"), 10)
    assert_same_rows(
        result, [(None, None, None), (0, None, None), (11, None, None), (4, 0, 0)]
    )


def read_page_sizes(spark, path):
    hadoop = spark._jvm.org.apache.hadoop
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), hadoop.fs.Path(str(path))
    )
    with closing(reader):
        indexes = [
            reader.readOffsetIndex(column)
            for group in reader.getRowGroups()
            for column in group.getColumns()
        ]
    return [
        index.getCompressedPageSize(page)
        for index in indexes
        for page in range(index.getPageCount())
    ]


def test_packed_chunks_are_written_in_small_parquet_pages(spark, tmp_path):
    # About 16 MB of synthetic token IDs in a single task.
    chunks = spark.range(0, 8192, 1, 1).selectExpr(
        "id % 1024 + 1 AS length",
        "binary(repeat(lpad(id, 4, '0'), int(length))) AS token_ids",
    )
    pack_chunks(chunks).write.parquet(str(tmp_path / "packed"), compression="none")
    page_sizes = [
        size
        for path in tmp_path.glob("packed/*.parquet")
        for size in read_page_sizes(spark, path)
    ]
    assert sum(page_sizes) > 16e6 and max(page_sizes) < 2e6


def test_empty_table(spark):
    assert (
        pack_chunks(queries.build_training_chunks(documents(spark, []))).collect() == []
    )


def test_fit_repeats_does_not_hang_as_first_linalg_call_after_fork():
    script = """
import subprocess
import numpy as np
from series_lake.llm.packing_plan import fit_repeats

subprocess.run("true", preexec_fn=lambda: None)
pairs = np.array([(1024 - short, short, 0) for short in range(1, 120)])
assert np.allclose(fit_repeats(pairs, np.ones(1025)), 1)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )
