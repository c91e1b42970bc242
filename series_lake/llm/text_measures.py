"""Text metrics used by the quality rules, computed over batches of texts."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from series_lake.llm.batches import (
    Words,
    count_per_item,
    sizes_to_offsets,
    offsets_to_parent_indices,
    get_text_buffers,
)
from series_lake.llm.tokens import Vocabulary

_IS_SYMBOL = np.array([byte in b"#*$%&|<>" for byte in range(256)])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_TOKENS = 8


def compute_surface_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams per text."""
    words = Words.of(texts)
    data, offsets = get_text_buffers(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(
            sizes_to_offsets(pc.utf8_length(words.values).to_numpy())[words.offsets]
        ),
        "n_symbols": count_per_item(_IS_SYMBOL.take(data), offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def compute_token_metrics(
    texts: pa.Array, vocabularies: Sequence[Vocabulary]
) -> dict[str, pa.Array | np.ndarray]:
    """Compute token metrics per text, averaged over the vocabularies. Empty texts get null metrics.

    ``token_entropy`` is the collision entropy: -log2 of the probability that two tokens of the text
    are equal. Unlike Shannon entropy, its estimate does not grow with text length. ``signature`` is
    a MinHash over token n-grams, which near-duplicates tend to share.
    """
    n_chars = pc.utf8_length(texts).to_numpy()
    metrics_per_vocabulary = []
    for vocabulary in vocabularies:
        ids, offsets = vocabulary.encode(texts)
        n_tokens = np.diff(offsets).astype(float)
        text_token_keys, counts = np.unique(
            offsets_to_parent_indices(offsets) << 32 | ids, return_counts=True
        )
        n_collisions = np.bincount(
            text_token_keys >> 32, counts * (counts - 1), len(texts)
        )
        n_fallbacks = count_per_item(vocabulary.is_fallback[ids], offsets)
        entropy = np.log2((n_tokens * (n_tokens - 1) + 1) / (n_collisions + 1))
        metrics_per_vocabulary.append(
            (
                n_tokens,
                n_chars / np.maximum(n_tokens, 1),
                n_fallbacks / np.maximum(n_tokens, 1),
                entropy,
            )
        )
    names = ("n_tokens", "chars_per_token", "byte_fallback_share", "token_entropy")
    means = {
        name: pa.array(mean, mask=n_chars == 0)
        for name, mean in zip(names, np.mean(metrics_per_vocabulary, axis=0))
    }
    return means | {"signature": _compute_signatures(ids, offsets)}


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most common script, taken from the first word of its letters' Unicode names."""
    data, offsets = get_text_buffers(texts)
    letter_counts = {"NONE": np.zeros(len(texts), np.int64)}
    letter_counts["LATIN"] = np.diff(offsets) - count_per_item(
        (data | 0x20) - np.uint8(ord("a")) >= 26, offsets
    )
    non_ascii = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    non_ascii_offsets = sizes_to_offsets(count_per_item(data >= 0xC0, offsets))
    encoded = pa.array(non_ascii).dictionary_encode()
    characters = map(chr, encoded.dictionary.to_pylist())
    scripts = np.array(
        [
            unicodedata.name(c, "OTHER").split()[0] if c.isalpha() else ""
            for c in characters
        ]
    )
    for script in sorted(set(scripts.tolist()) - {""}):
        in_script = (scripts == script)[encoded.indices.to_numpy()]
        letter_counts[script] = letter_counts.get(script, 0) + count_per_item(
            in_script, non_ascii_offsets
        )
    return pa.array(list(letter_counts)).take(
        np.argmax(list(letter_counts.values()), axis=0)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(flat_lines)).to_numpy() > 0
    text_indices = offsets_to_parent_indices(lines.offsets.to_numpy())[non_blank]
    deduped_text_indices = (
        np.unique(text_indices << 32 | _dictionary_encode(flat_lines)[non_blank]) >> 32
    )
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count words in trigrams that repeat within a text, pruning unique prefixes one word at a time."""
    codes = _dictionary_encode(words.values)
    starts, group_ids = words.window_starts(3)
    for position in range(3):
        group_ids = _dictionary_encode(
            pa.array(group_ids << 32 | codes[starts + position])
        )
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return count_per_item(in_repeated_trigram, words.offsets)


def _compute_signatures(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_indices = offsets_to_parent_indices(offsets)
    end_text_indices = text_indices[_SIGNATURE_TOKENS - 1 :]
    hashes = np.zeros(len(end_text_indices), np.uint64)
    for position in range(_SIGNATURE_TOKENS):
        hashes += ids[position : position + len(end_text_indices)]
        hashes *= _HASH_MULTIPLIER
    in_same_text = text_indices[: len(end_text_indices)] == end_text_indices
    min_hashes = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, end_text_indices[in_same_text], hashes[in_same_text].view(np.int64)
    )
    return min_hashes


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
