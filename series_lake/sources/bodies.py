"""Helpers for response bodies of any size.

A small body is stored inline in the ``body`` column. A large one is spooled to a file in a shared
directory, and its row has only ``spool``, which holds the file's URI, size and checksum.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from series_lake.functions.arrays import let
from series_lake.sources.object_paths import resolve_filesystem

SPOOL_TYPE = "struct<uri: string, n_bytes: bigint, sha256: string>"
SLICE_BYTES = 1 << 10

_SPOOL_READ_BYTES = 1 << 20


def body_size() -> Column:
    """Return the size in bytes of a row's body, whether inline or spooled."""
    return F.coalesce("spool.n_bytes", F.octet_length("body"))


def body_sha256() -> Column:
    """Return the SHA-256 checksum of a row's body, whether inline or spooled."""
    return F.coalesce("spool.sha256", F.sha2("body", 256))


def split_into_slices(body: Column) -> Column:
    """Split a binary column into a non-empty array of ``SLICE_BYTES`` slices; the last may be shorter.

    Spark sends Python up to 10,000 rows per batch. With one slice per row, a batch is limited to a
    few megabytes regardless of the size or number of bodies.
    """

    def slice_bytes(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(SLICE_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substr(data, start, F.lit(SLICE_BYTES))
        )

    return let(body, slice_bytes)


def receive_body(
    chunks: Iterable[bytes], spool_uri: str | None, max_row_bytes: int
) -> dict:
    """Buffer chunks into a row's ``body`` field, or spool them if they are too large. Runs on executors."""
    chunks, buffer = iter(chunks), bytearray()
    for chunk in chunks:
        buffer += chunk
        if spool_uri and len(buffer) > max_row_bytes:
            return {
                "spool": _write_spool(
                    chain([buffer], chunks), f"{spool_uri}/{uuid.uuid4().hex}"
                )
            }
    return {"body": bytes(buffer)}


def read_spool(spool: dict) -> Iterator[bytes]:
    """Yield a spooled body in chunks. Runs on executors."""
    fs, path = resolve_filesystem(spool["uri"])
    with fs.open_input_file(path) as file:
        while chunk := file.read(_SPOOL_READ_BYTES):
            yield chunk


def _write_spool(chunks: Iterable[bytes], uri: str) -> dict:
    fs, path = resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    digest = hashlib.sha256()
    with fs.open_output_stream(path, compression=None) as stream:
        for chunk in chunks:
            digest.update(chunk)
            stream.write(chunk)
        return {"uri": uri, "n_bytes": stream.tell(), "sha256": digest.hexdigest()}
