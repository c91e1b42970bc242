"""Tokenize texts with public vocabularies, encoding each distinct word only once."""

import base64
import json
import os
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from series_lake.llm.batches import binary_array, get_text_buffers

# The standard pre-tokenization regex for byte-level BPE vocabularies.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that cannot start a Unicode whitespace character or a special token.
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)
# Bytes that cannot end ASCII whitespace or the SentencePiece space marker (U+2581).
_ENDS_WORD = np.array([byte > 0x20 and byte != 0x81 for byte in range(256)])
# One space, then a short run of characters that are stable across Unicode versions. Excludes special tokens.
_PLAIN_WORD_PATTERN = r"^ [!-;=-~\x{C0}-\x{52F}][\n!-;=-~\x{C0}-\x{52F}]{0,99}$"
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_BATCH = 64
_MAX_TIKTOKEN_WORD_LENGTH = 4096

EncodeFn = Callable[[str], Sequence[int]]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in ``directory`` (default ``$TOKENIZER_DIR``). Executors must be able to read it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A BPE tokenizer that caches token ids per word.

    No token crosses the boundary before a word's leading space, so a text can be split there and
    its words encoded independently, mostly from the cache. ``is_fallback`` flags the ids that
    represent raw bytes or partial characters.
    """

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        encode: EncodeFn,
        encode_plain: EncodeFn,
        prefix: str = "",
    ):
        token_bytes = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        self.is_fallback = np.array(
            ["\ufffd" in token.decode(errors="replace") for token in token_bytes]
        )
        self._opens_word = np.array([token.startswith(b" ") for token in token_bytes])
        self._encode = encode
        self._encode_plain = encode_plain
        self._prefix = prefix
        self._words = self._ids = pa.array([], pa.binary())

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level ``.json`` tokenizer, a ``.tiktoken`` rank file or a SentencePiece ``.model``."""
        return {
            ".json": _load_byte_level_bpe,
            ".tiktoken": _load_tiktoken,
            ".model": _load_sentencepiece,
        }[Path(path).suffix](path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_text_buffers(
            pc.binary_replace_slice(texts, 0, 0, self._prefix)
        )
        spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
        boundaries = spaces[
            _ENDS_WORD[data[spaces - 1]] & _STARTS_WORD[data[spaces + 1]]
        ]
        word_offsets = np.insert(
            boundaries, np.searchsorted(boundaries, offsets), offsets
        )
        words = binary_array(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = get_text_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            byte_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        cache_indices = np.full(len(words), -1)
        hits = pc.index_in(self._words, words)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).cast(pa.string())
        is_plain = pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        non_plain_ids = [
            np.array(self._encode(word), "<u4").tobytes()
            for word in new_words.filter(~is_plain).to_pylist()
        ]
        insert_order = np.concatenate((misses[is_plain], misses[~is_plain]))
        cache_indices[insert_order] = len(self._words) + np.arange(len(insert_order))
        self._words = pa.concat_arrays([self._words, words.take(insert_order)])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._plain_ids(new_words.filter(is_plain)),
                pa.array(non_plain_ids, pa.binary()),
            ]
        )
        return self._ids.take(cache_indices)

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids per word at tokens that start with a space."""
        data, offsets = get_text_buffers(words)
        batches = binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_BATCH], offsets[-1])
        ).cast(pa.string())
        ids = np.array(
            [
                token_id
                for batch in batches.to_pylist()
                for token_id in self._encode_plain(batch)
            ],
            "<u4",
        )
        return binary_array(
            ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        )


def _load_byte_level_bpe(path: str) -> Vocabulary:
    """Load a byte-level BPE tokenizer.

    Ids that follow merge order are valid ranks, so plain words can use the faster tiktoken encoder.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        not isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        or not pre_tokenizer.use_regex
        or tokenizer.normalizer
    ):
        raise ValueError(f"{path} is no plain byte-level tokenizer")

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    # The file stores unprintable bytes as code points starting at U+0100.
    unprintable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    byte_decoder = dict(enumerate(unprintable, start=0x100))
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in tokenizer.get_vocab().items()
    }
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return Vocabulary(
        tokens,
        encode,
        _build_tiktoken_encoder(tokens) if merge_ids == sorted(merge_ids) else encode,
    )


def _load_tiktoken(path: str) -> Vocabulary:
    """Load a tiktoken rank file. Very long words are encoded in chunks to avoid a stack overflow."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    encode = _build_tiktoken_encoder(tokens)

    def encode_in_chunks(word: str) -> list[int]:
        starts = range(0, len(word), _MAX_TIKTOKEN_WORD_LENGTH)
        return [
            token_id
            for start in starts
            for token_id in encode(word[start : start + _MAX_TIKTOKEN_WORD_LENGTH])
        ]

    return Vocabulary(tokens, encode_in_chunks, encode)


def _build_tiktoken_encoder(tokens: Mapping[int, bytes]) -> EncodeFn:
    ranks = {token: rank for rank, token in tokens.items()}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def _load_sentencepiece(path: str) -> Vocabulary:
    """Load a SentencePiece model.

    The model prepends a space to its input, so texts are prefixed with a space and each word's
    leading space is stripped before encoding.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(len(model))))
    tokens = {
        token_id: piece.replace("\u2581", " ").encode()
        for token_id, piece in enumerate(pieces)
    }
    # Newlines and tabs have no dedicated pieces but are normal in text, so don't flag them as byte fallback.
    tokens |= {
        model.piece_to_id(f"<0x{byte:02X}>"): b"\xff"
        for byte in range(256)
        if not bytes([byte]).isspace()
    }

    def encode(text: str) -> list[int]:
        return model.encode(text[1:])

    return Vocabulary(tokens, encode, encode, prefix=" ")
