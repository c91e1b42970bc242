"""Detect credentials in text by pattern matching, and by decoding candidates and validating their structure."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from series_lake.execution import spread
from series_lake.llm.batches import batch_udf, struct_array, task_text
from series_lake.llm.key_formats import (
    from_base64,
    classify_private_key,
    classify_web_token,
)
from series_lake.llm.rows import with_struct_fields
from series_lake.llm.spans import SpanRule, find_rule_spans, iter_matching_texts

_SECRET_NAME_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT_RULE = SpanRule(
    "assign",
    rf"""{_SECRET_NAME_PATTERN} *["']?([A-Za-z0-9+/_.=-]+)""",
    _SECRET_NAME_PATTERN,
    lambda match: len(match[2]) >= 6,
)
_ACCESS_KEY_RULE = SpanRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA")
_HEX_RULE = SpanRule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}")
BASE_RULES = (_ASSIGNMENT_RULE, _ACCESS_KEY_RULE, _HEX_RULE)

_ENCODED_TRIGGER = r"[A-Za-z0-9+/_-]{22}"
# Newlines in an ASCII-armoured block may be escaped as \n, for example inside a JSON string.
_ARMOUR_NEWLINE_PATTERN = re.compile(r"\\[nr]|[\r\n]")
_ARMOURED_BLOCK_PATTERN = (
    r"-----BEGIN ([A-Z0-9 ]{1,60})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_WEB_TOKEN_PATTERN = (
    r"(?<![\w-])e[wy][\w-]{8,}+\.[\w-]*+\.[\w-]{16,}+(?:\.[\w-]++\.[\w-]{22,}+)?"
)
_BASE64_RUN_PATTERN = r"[\w+/-]{22,}+={0,2}"
_BASE64_FULL_LINES_PATTERN = r"(?<![\w+/])[\w+/]{60,}+(?:\r?\n *[\w+/]{60,}+)*+"
_BASE64_LAST_LINE_PATTERN = r"(?:\r?\n *[\w+/]++)?={0,2}"
_HEX_RUN_PATTERN = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2})++)")
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def scan_secrets(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, in code points and sorted by start.

    The kinds ``assign`` (a value assigned to a name such as password), ``access`` (an access key id)
    and ``hex`` are detected by pattern alone. They sort first, in that order, among spans with the
    same start. All other kinds are reported only if an ASCII-armoured block, a JWT, or single-line
    or multiline base64 or hex decodes to a valid structure:

    - ``rsa_``, ``dsa_``, ``ec_``, ``pkcs8_``, ``encrypted_``, ``openssh_`` and ``pgp_private_key``:
      all nested lengths are consistent, and the fields match a private key format;
    - ``signed_token`` and ``encrypted_token``: the header is JSON that specifies an algorithm, and
      the signature length matches that algorithm;
    - ``encoded_secret``: the decoded text contains such a secret or an assignment.

    Each row is scanned in full and independently, without a shuffle, so ids and duplicates do not
    matter. A null or empty text has no spans. ``secrets`` replaces an input column of that name;
    other columns pass through. Empty input produces empty output.
    """
    scan_udf = batch_udf(
        lambda: _scan_batch,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )
    return with_struct_fields(spread(docs), scan_udf(task_text(text_column)))


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the spans of structurally valid secrets, skipping any contained in another span."""
    classifiers = {
        _ARMOURED_BLOCK_PATTERN: lambda block: _classify_armoured_block(
            *block.groups()
        ),
        _WEB_TOKEN_PATTERN: lambda token: classify_web_token(token[0]),
        **dict.fromkeys(
            (
                _BASE64_RUN_PATTERN,
                _BASE64_FULL_LINES_PATTERN,
                _BASE64_FULL_LINES_PATTERN + _BASE64_LAST_LINE_PATTERN,
            ),
            _classify_encoded_secret,
        ),
    }
    validated_spans = [
        (kind, *candidate.span())
        for pattern, classify in classifiers.items()
        for candidate in re.finditer(pattern, text, re.ASCII)
        if (kind := classify(candidate))
    ]
    max_end = 0
    for kind, start, end in sorted(
        validated_spans, key=lambda span: (span[1], -span[2])
    ):
        if end > max_end:
            yield kind, start, end
            max_end = end


def _scan_batch(texts: pa.Array) -> pa.Array:
    spans = find_rule_spans(texts, BASE_RULES)
    for row_index, text in iter_matching_texts(texts, _ENCODED_TRIGGER):
        spans[row_index] += find_validated_spans(text)
    sorted_spans = [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]
    return struct_array(secrets=pa.array(sorted_spans, pa.list_(_SPAN_TYPE)))


def _classify_armoured_block(label: str, body: str) -> str | None:
    lines = [line.strip(" \t\"',") for line in _ARMOUR_NEWLINE_PATTERN.split(body)]
    base64_lines = (
        line for line in lines if ":" not in line and not line.startswith("=")
    )
    data = from_base64("".join(base64_lines).replace(" ", ""))
    # A legacy encrypted PEM key can only be recognized by its header and block-aligned ciphertext.
    if (
        label.endswith("PRIVATE KEY")
        and "DEK-Info:" in body
        and len(data) >= 48
        and len(data) % 8 == 0
    ):
        return "encrypted_private_key"
    return classify_private_key(data)


def _classify_encoded_secret(run: re.Match) -> str | None:
    """Decode a hex or base64 match and return the kind of secret it contains, if any.

    Each decoded layer is shorter than its encoding, so the recursion terminates quickly.
    """
    encoded = "".join(run[0].split())
    hex_match = _HEX_RUN_PATTERN.fullmatch(encoded)
    data = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
    if kind := classify_private_key(data):
        return kind
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    contains_secret = (
        any(_ASSIGNMENT_RULE.matches(text))
        or any(_ACCESS_KEY_RULE.matches(text))
        or any(find_validated_spans(text))
    )
    return "encoded_secret" if contains_secret else None
