"""An object store backed by a directory tree, with reads and writes running on the executors.

Spark has no sink that writes files with explicit names, so tasks use Arrow file systems.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from series_lake.execution import materialize
from series_lake.sources.bodies import SLICE_BYTES, read_spool, split_into_slices
from series_lake.sources.folders import Folder
from series_lake.sources.object_paths import (
    TEMP_FILE_PREFIX,
    resolve_filesystem,
    key_to_path,
)

_BYTES_PER_BATCH = 4 << 20
_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 8 << 10
_WRITE_BYTES = 64 << 10

Batches = Iterator[pa.RecordBatch]


def store_objects(
    objects_df: DataFrame,
    root: str,
    keep_identical: bool = False,
    content_type: str | None = None,
) -> DataFrame:
    """Write each ``body`` or ``spool`` byte for byte under its ``object_key``.

    Writes are atomic, so task retries are safe. An existing object is overwritten unless its
    content is identical and ``keep_identical`` is set. ``content_type`` is passed to stores that
    support it. Once all objects are written, returns the input rows with ``n_bytes`` and
    ``stored_at`` in place of ``body``.

    Bodies are sent to the Python workers in slices. The first slice has the object's metadata in ``head``.
    """
    metadata_df = objects_df.drop("body")
    result_fields = StructType.fromDDL("n_bytes bigint, stored_at timestamp_ntz")
    schema = StructType([*metadata_df.schema, *result_fields])
    root_uri = Folder(objects_df.sparkSession, root).uri()
    header = F.struct(
        F.struct(*metadata_df.columns).alias("row"),
        F.octet_length("body").alias("n_bytes"),
        F.when(F.lit(keep_identical), F.sha2("body", 256)).alias("sha256"),
    )
    slices_df = objects_df.select(
        F.inline(F.arrays_zip(F.array(header), split_into_slices(F.col("body")))).alias(
            "head", "slice"
        )
    )
    write_fn = partial(
        _write_object_batches,
        root_uri,
        keep_identical,
        content_type,
        to_arrow_schema(schema),
    )
    return materialize(slices_df.mapInArrow(write_fn, schema))


def with_file_checksums(listing_df: DataFrame, root: str) -> DataFrame:
    """Add the ``sha256`` of each listed file, reading it in small blocks."""
    digests_df = read_file_bytes(
        listing_df, root, lambda file, _: _sha256(file), F.col("size_bytes")
    )
    return digests_df.withColumn("sha256", F.col("bytes").cast("string")).drop("bytes")


def with_file_bodies(listing_df: DataFrame, root: str) -> DataFrame:
    """Add the full ``body`` of each listed file. Intended for non-splittable documents."""
    bodies_df = read_file_bytes(
        listing_df, root, lambda file, _: file.read(), F.col("size_bytes")
    )
    return bodies_df.withColumnRenamed("bytes", "body")


def read_file_bytes(
    df: DataFrame,
    root: str,
    read_fn: Callable[[pa.NativeFile, dict], bytes],
    read_size: Column,
) -> DataFrame:
    """Add a ``bytes`` column by applying ``read_fn`` to the file at each row's ``path``.

    A listing is tiny compared to its files, so its partitioning does not reflect the workload. It is
    repartitioned based on the sum of ``read_size``, the number of bytes to read per row.
    """

    def read_files(batches: Batches) -> Batches:
        files, base_path = resolve_filesystem(root_uri)
        for batch in batches:
            results, buffered_bytes = [], 0
            for rows_read, row in enumerate(batch.to_pylist(), start=1):
                with files.open_input_file(f"{base_path}/{row['path']}") as file:
                    results.append(read_fn(file, row))
                buffered_bytes += len(results[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    output_batch = batch[rows_read - len(results) : rows_read]
                    yield output_batch.append_column(
                        "bytes", pa.array(results, pa.binary())
                    )
                    results, buffered_bytes = [], 0

    spark = df.sparkSession
    root_uri = Folder(spark, root).uri()
    total_bytes = df.select(F.sum(read_size + _OPEN_COST_BYTES)).first()[0] or 0
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK + 1
    )
    repartitioned_df = df.repartition(
        max(min_partitions, total_bytes // _MAX_BYTES_PER_TASK + 1)
    )
    return repartitioned_df.mapInArrow(
        read_files, StructType(list(df.schema)).add("bytes", "binary")
    )


@contextmanager
def replacing(
    files: fs.FileSystem, path: str, content_type: str | None = None
) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that atomically replaces ``path`` on success. For use in tasks."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    metadata = {"Content-Type": content_type} if content_type else None
    files.create_dir(parent_dir)
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BYTES, metadata=metadata
    ) as stream:
        yield stream
    files.move(temp_path, path)


def _write_object_batches(
    root_uri: str,
    keep_identical: bool,
    content_type: str | None,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    files, base_path = resolve_filesystem(root_uri)
    results, processed_bytes = [], 0
    for row, body_info, chunks in _reassemble_objects(batches):
        path = f"{base_path}/{key_to_path(row['object_key'])}"
        if not (keep_identical and _matches_stored_checksum(files, path, body_info)):
            with replacing(files, path, content_type) as stream:
                stream.writelines(chunks)
        results.append(
            row | {"n_bytes": body_info["n_bytes"], "stored_at": datetime.now(UTC)}
        )
        processed_bytes += body_info["n_bytes"] + _OPEN_COST_BYTES
        if processed_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(results, schema)
            results, processed_bytes = [], 0
    if results:
        yield pa.RecordBatch.from_pylist(results, schema)


def _reassemble_objects(
    batches: Batches,
) -> Iterator[tuple[dict, dict, Iterator[bytes]]]:
    """Yield each object's row, body size and checksum, and a chunk iterator valid until the next object."""
    slices = (
        pair
        for batch in batches
        for pair in zip(batch["head"].to_pylist(), batch["slice"].to_pylist())
    )
    for header, first_slice in slices:
        if header is None:
            continue
        if spool := header["row"].get("spool"):
            yield header["row"], spool, read_spool(spool)
        elif first_slice is None:
            raise ValueError(f"No body to store under {header['row']['object_key']!r}")
        else:
            remaining_slices = islice(
                slices, max(header["n_bytes"] - 1, 0) // SLICE_BYTES
            )
            yield header["row"], header, chain(
                [first_slice], (chunk for _, chunk in remaining_slices)
            )


def _matches_stored_checksum(files: fs.FileSystem, path: str, body_info: dict) -> bool:
    if files.get_file_info(path).size != body_info["n_bytes"]:
        return False
    with files.open_input_file(path) as stored_file:
        return _sha256(stored_file).decode() == body_info["sha256"]


def _sha256(file: pa.NativeFile) -> bytes:
    return hashlib.file_digest(file, "sha256").hexdigest().encode()
