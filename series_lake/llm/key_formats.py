"""Detect private keys and signed tokens by validating the structure of their decoded bytes."""

import base64
import json
import re

# Field layout of each DER private key format, as the hex tags in the outer sequence: 02 integer,
# 04 octet string, 30 sequence, and a0, a1 and 81 for optional fields.
_DER_KEY_PATTERNS = {
    "rsa_private_key": r"(02){9}(30)?",
    "dsa_private_key": r"(02){6}",
    "ec_private_key": r"0204(a0)?(a1)?",
    "pkcs8_private_key": r"023004(a0)?(81|a1)?",
    "encrypted_private_key": r"3004",
}
# Object identifier (OID) prefixes of the PKCS #5 and PKCS #12 encryption schemes.
_ENCRYPTION_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature lengths in bytes by JOSE algorithm. RSA signatures are as long as their key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{scheme}{bits}": range(128, 2049, 64)
    for scheme in ("RS", "PS")
    for bits in (256, 384, 512)
}
_SEQUENCE = 0x30
_OBJECT_ID = 0x06
_CONSTRUCTED = 0x20
_PGP_SECRET_KEY_TAG = 5


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def classify_private_key(data: bytes) -> str | None:
    """Return the key type if ``data`` is exactly one private key, else None (including public keys and certificates)."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _classify_openssh_key(_ByteReader(data[len(_OPENSSH_MAGIC) :]))
        return (
            _classify_der_key(data)
            if data[:1] == bytes([_SEQUENCE])
            else _classify_pgp_key(_ByteReader(data))
        )
    except ValueError:
        return None


def classify_web_token(token: str) -> str | None:
    """Classify dot-separated base64 parts as a signed (JWS) or encrypted (JWE) token, or return None."""
    header, *parts = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict) or not isinstance(fields.get("alg"), str):
        return None
    if len(parts) == 2 and len(parts[1]) in _SIGNATURE_BYTES.get(fields["alg"], ()):
        return "signed_token"
    if (
        len(parts) == 4
        and "enc" in fields
        and len(parts[1]) in (12, 16)
        and len(parts[3]) in (16, 24, 32)
    ):
        return "encrypted_token"
    return None


class _ByteReader:
    """Reads a buffer sequentially, raising ValueError on any read past its end."""

    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, count: int) -> memoryview:
        if count > len(self.rest):
            raise ValueError("A length runs past its container")
        chunk, self.rest = self.rest[:count], self.rest[count:]
        return chunk

    def number(self, width: int) -> int:
        return int.from_bytes(self.take(width))

    def prefixed(self, width: int) -> memoryview:
        return self.take(self.number(width))


def _parse_der_fields(data: bytes | memoryview) -> list[tuple[int, memoryview]]:
    reader, fields = _ByteReader(data), []
    while reader.rest:
        tag, size = reader.take(2)
        fields.append(
            (tag, reader.prefixed(size - 0x80) if size >= 0x80 else reader.take(size))
        )
    return fields


def _classify_der_key(data: bytes) -> str | None:
    ((_, body),) = _parse_der_fields(data)
    fields = _parse_der_fields(body)
    pending_fields = list(fields)
    while pending_fields:
        tag, content = pending_fields.pop()
        if tag & _CONSTRUCTED:
            pending_fields += _parse_der_fields(content)

    layout = bytes(tag for tag, _ in fields).hex()
    key_type = next(
        (
            name
            for name, pattern in _DER_KEY_PATTERNS.items()
            if re.fullmatch(pattern, layout)
        ),
        None,
    )
    if key_type == "encrypted_private_key":
        (tag, scheme), *_ = _parse_der_fields(fields[0][1])
        return (
            key_type
            if tag == _OBJECT_ID and bytes(scheme).startswith(_ENCRYPTION_OID_PREFIXES)
            else None
        )
    return key_type if key_type and fields[0][1] in (b"\0", b"\1") else None


def _classify_openssh_key(reader: _ByteReader) -> str | None:
    cipher, _, _ = (reader.prefixed(4) for _ in range(3))
    for _ in range(reader.number(4)):
        _ByteReader(reader.prefixed(4)).prefixed(4)
    private_section = _ByteReader(reader.prefixed(4))
    checkints_match = private_section.number(4) == private_section.number(4)
    return "openssh_private_key" if checkints_match or cipher != b"none" else None


def _classify_pgp_key(reader: _ByteReader) -> str | None:
    tag, key = _read_pgp_packet(reader)
    if (
        tag != _PGP_SECRET_KEY_TAG
        or len(key) < 32
        or key[0] not in (4, 5, 6)
        or not 1 <= key[5] <= 28
    ):
        return None
    while reader.rest:
        _read_pgp_packet(reader)
    return "pgp_private_key"


def _read_pgp_packet(reader: _ByteReader) -> tuple[int, memoryview]:
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("No packet header")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.prefixed(1 << (header & 3))
    size = reader.number(1)
    if size >= 192:
        size = (
            reader.number(4)
            if size == 255
            else (size - 192 << 8) + reader.number(1) + 192
        )
    return header & 0x3F, reader.take(size)
