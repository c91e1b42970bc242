"""Conversion between object keys and file paths.

Keys are normally used as paths verbatim, including spaces, percent signs and non-ASCII characters.
Because they come from web pages and feed lists, any segment that could allow path traversal or is
not a valid file name is escaped.
"""

import re
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql import functions as F

TEMP_FILE_PREFIX = ".unfinished-"

_MAX_NAME_BYTES = 255
# Leaves room for the root prefix within the 4,096-byte path limit.
_MAX_KEY_BYTES = 3072
# Escaped segments are percent-encoded and chunked. The last chunk is prefixed with "%=", earlier ones with "%+".
_RESERVED_SEGMENT = re.compile(
    rf"\.{{0,2}}\Z|%[=+]|{re.escape(TEMP_FILE_PREFIX)}|[^\0]*\0"
)
_ESCAPED_SEGMENT = re.compile(r"(?<![^/])(?:%\+[^/]*/)*%=[^/]*")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def key_to_path(key: str) -> str:
    """Convert an object key to a path relative to the root."""
    return "/".join(map(_escape_segment, key.split("/")))


def path_to_key(path: str) -> str:
    """Convert a relative path back to its object key."""
    return _ESCAPED_SEGMENT.sub(
        lambda match: unquote("".join(chunk[2:] for chunk in match[0].split("/"))), path
    )


def is_storable(key: Column) -> Column:
    """Check that the key is a valid path: no NUL, and within the segment and total length limits."""
    segments_fit = F.forall(
        F.split(key, "/"), lambda segment: F.octet_length(segment) <= _MAX_NAME_BYTES
    )
    return segments_fit & (F.octet_length(key) <= _MAX_KEY_BYTES) & ~key.contains("\0")


def resolve_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and base path that tasks use to access ``root_uri``."""
    parsed_uri = urlsplit(root_uri)
    if parsed_uri.scheme == "file":
        return fs.LocalFileSystem(), unquote(parsed_uri.path)
    scheme = _ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
    return fs.FileSystem.from_uri(parsed_uri._replace(scheme=scheme).geturl())


def _escape_segment(segment: str) -> str:
    if (
        not _RESERVED_SEGMENT.match(segment)
        and len(segment.encode()) <= _MAX_NAME_BYTES
    ):
        return segment
    encoded = quote(segment)
    chunk_size = _MAX_NAME_BYTES - 2
    *leading_chunks, last_chunk = (
        encoded[start : start + chunk_size]
        for start in range(0, len(encoded) + 1, chunk_size)
    )
    return "".join(f"%+{chunk}/" for chunk in leading_chunks) + f"%={last_chunk}"
