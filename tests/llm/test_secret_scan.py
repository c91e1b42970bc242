"""Tests for secret scanning. All keys, tokens and passwords are synthetic: well-formed, with random content."""

import base64
import hashlib
import json
import random
import re

import pytest

from series_lake.llm import queries
from series_lake.llm.secret_scan import find_validated_spans, scan_secrets
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

noise = random.Random(0).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_fields(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_pem(label, data, headers=""):
    return f"-----BEGIN {label}-----\n{headers}{base64.encodebytes(data).decode()}-----END {label}-----"


def encode_jose_token(header, *parts):
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return ".".join(part.decode().rstrip("=") for part in encoded)


RSA_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, noise(129)) for _ in range(8))
)
KEYS = {
    "rsa_private_key": RSA,
    "dsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, noise(40)) for _ in range(5))
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
    ),
    "pkcs8_private_key": encode_der(
        0x30, encode_der(2, b"\0"), RSA_ALGORITHM, encode_der(4, RSA)
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, noise(64)),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_fields(
        encode_ssh_fields(b"ssh-ed25519", noise(32)), b"samesame" + noise(96)
    ),
    "pgp_private_key": b"\xc5\x58\x04"
    + noise(4)
    + b"\x16"
    + noise(82)
    + b"\xb4\x04name",
}


def reference_spans(text):
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_every_encoding_unless_truncated(kind):
    def iter_encodings(data):
        pem_block = encode_pem("PRIVATE KEY", data)
        yield from (
            pem_block,
            json.dumps(pem_block)[1:-1],
            pem_block.replace("\n", " "),
        )
        yield from (
            base64.b64encode(data).decode(),
            base64.encodebytes(data).decode().strip(),
        )
        yield from (data.hex().upper(), data.hex("\n", -32))

    for encoded in iter_encodings(KEYS[kind]):
        assert list(find_validated_spans(f"😀 key: {encoded} end")) == [
            (kind, 7, 7 + len(encoded))
        ]
    for encoded in iter_encodings(KEYS[kind][:-1]):
        assert not list(find_validated_spans(encoded))


def test_detects_tokens_and_encoded_secrets():
    signed_token = encode_jose_token(
        {"alg": "HS256", "typ": "JWT"}, b'{"sub":"made-up"}', noise(32)
    )
    cases = {
        signed_token: "signed_token",
        encode_jose_token({"alg": "RS256"}, b"{}", noise(256)): "signed_token",
        encode_jose_token(
            {"alg": "dir", "enc": "A256GCM"}, b"", noise(12), noise(50), noise(16)
        ): "encrypted_token",
        base64.b64encode(
            encode_pem("RSA PRIVATE KEY", RSA).encode()
        ).decode(): "encoded_secret",
        base64.b64encode(signed_token.encode()).hex(): "encoded_secret",
        base64.b64encode(b"db_password = made-up-word").decode(): "encoded_secret",
    }
    for text, kind in cases.items():
        assert list(find_validated_spans(f"Bearer {text}. Next")) == [
            (kind, 7, 7 + len(text))
        ]


def test_validation_rejects_false_positives():
    der_with_invalid_inner_length = encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, b"\x06\x20short"),
        encode_der(4, noise(40)),
    )
    texts = [
        encode_pem(
            "PUBLIC KEY", encode_der(0x30, RSA_ALGORITHM, encode_der(3, noise(140)))
        ),
        encode_pem("PRIVATE KEY", b"put your key here, please"),
        encode_pem("PRIVATE KEY", der_with_invalid_inner_length),
        encode_jose_token({"alg": "HS256"}, b"{}", noise(31)),
        encode_jose_token({"name": "no algorithm"}, b"{}", noise(32)),
        base64.b64encode(b"just an ordinary sentence, encoded").decode(),
        *(
            encode(noise(size)).decode()
            for size in range(16, 3000)
            for encode in (base64.b64encode, base64.b16encode)
        ),
    ]
    assert not list(find_validated_spans("\n".join(texts)))


def test_rule_spans_match_brute_force_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "paſſwd",
        "toKen",
        "secret",
        *"==::  \"'\n😀.",
    ]
    fragments += ["AKIA", "0123456789ab", "ZZ999999"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1500)]
    actual = scan_secrets(documents(spark, rows)).select("doc_id", "secrets").collect()
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in actual} == {
        doc_id: reference_spans(text) for doc_id, text in rows
    }


def test_query_matches_brute_force(spark, data_root):
    expected = []
    for doc_id, text, *_ in load_sample_documents(data_root / "sf0.01"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_report(spark, str(data_root / "sf0.01")), expected)


def test_handles_edge_case_rows_and_key_at_end_of_long_text(spark):
    filler = "-----BEGIN X----- eyJ" * 30_000
    rows = [
        *make_edge_case_rows(),
        (40, filler + " " + encode_pem("RSA PRIVATE KEY", RSA)),
    ]
    actual = scan_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(actual) == len(rows)
    assert [row.secrets for row in actual if row.secrets] == [
        [("rsa_private_key", len(filler) + 1, len(rows[-1][1]))]
    ]
    assert_conflicting_columns_preserved(actual)


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
