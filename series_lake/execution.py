"""Partitioning, checkpointing and join helpers that affect physical execution, never query results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20
# Dense (highly compressed) tables, such as series file lines, take about 30x their on-disk size in memory.
_DENSE_BYTES_PER_TASK = 4 << 20
_DENSE_OPEN_COST_BYTES = 128 << 10
_MAX_TASKS = 100_000
_UNKNOWN_SIZE_BYTES = 2**63 - 1
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SCOPED_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``.

    If it is unset, a local session falls back to a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="series-lake-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    parent_dir = _SCOPED_SCRATCH_DIR.get() or f"{get_checkpoint_dir(spark)}/series-lake"
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a staging directory for one job step and delete it on exit."""
    staging_dir = new_scratch_path(spark, label)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created inside this context."""
    with staging_folder(spark, "scope") as scope_dir:
        token = _SCOPED_SCRATCH_DIR.set(scope_dir)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_DIR.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, but via Parquet, for DataFrames whose size Catalyst would misestimate.

    A checkpoint inherits its source plan's size estimate, whereas a written table reports its actual size.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(lookup_df: DataFrame, fallback_hint: str = "merge") -> DataFrame:
    """Measure a materialized DataFrame and add a broadcast hint only if it is small enough.

    Above ``MAX_BROADCAST_BYTES`` the join shuffles, and adaptive query execution (AQE) handles skewed keys.
    ``fallback_hint`` sets the strategy for that join; ``shuffle_hash`` avoids sorting the other side.
    """
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    size_bytes = lookup_df.select(F.sum(F.octet_length(row_json))).first()[0] or 0
    return lookup_df.hint(
        "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else fallback_hint
    )


def prepare_lookup(df: DataFrame, fallback_hint: str = "merge") -> DataFrame:
    """Prepare a derived, usually small lookup table for a join with a large table.

    Spark overestimates the size of an aggregate and shuffles the large side before runtime statistics
    are available. It also cannot apply skew join optimization when one side is an aggregate. The lookup
    is therefore materialized and measured first.
    """
    return broadcast_if_small(materialize(df), fallback_hint)


def is_small(df: DataFrame) -> bool:
    """Return whether Catalyst's size estimate implies fewer file splits than cores."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes < min(
        _get_default_parallelism(df) * _MIN_SPLIT_BYTES, _MAX_SPLIT_BYTES
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small, highly compressed input across all cores before expensive per-row work.

    A large input already has a split per core and is returned unchanged.
    """
    return df.repartition(_get_default_parallelism(df), *keys) if is_small(df) else df


def read_dense(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a dense table or stream with ``read``, using splits small enough to sort or aggregate in memory.

    Split size is configured on the session that reads the files. To leave other tables unaffected,
    the read runs in a copy of ``spark`` and is passed back through a global temp view.
    """
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, but already apply to both sessions.
        with suppress(AnalysisException):
            read_session.conf.set(name, value)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", _DENSE_BYTES_PER_TASK)
    read_session.conf.set("spark.sql.files.openCostInBytes", _DENSE_OPEN_COST_BYTES)
    view_name = f"dense_{uuid.uuid4().hex}"
    read(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def repartition_dense(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, with one partition per split of its dense ``source``.

    Intended for high-cardinality aggregations, where map-side partial aggregation saves nothing and
    the session's fixed shuffle partition count would let the groups per task grow with the input.
    Falls back to that count if the source size is unknown.
    """
    num_partitions = _estimate_dense_partitions(source)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_dense_by_range(
    df: DataFrame, source: DataFrame, *sort_cols: str
) -> DataFrame:
    """Like :func:`repartition_dense`, but range-partition ``df`` evenly by ``sort_cols``.

    Small groups are co-located in one partition, while large groups span as many as needed.
    """
    num_partitions = _estimate_dense_partitions(source)
    return (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else df.repartitionByRange(*sort_cols)
    )


@contextmanager
def dense_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the advisory shuffle partition size so that dense rows can be sorted in memory.

    AQE sizes partitions by compressed bytes, and its 64 MB default holds millions of such rows.
    The config is session-wide, so it also affects concurrent jobs. If the session already uses
    a smaller size, it is left unchanged.
    """
    previous_size = spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY, None)
    if (
        previous_size
        and spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            previous_size
        )
        <= _DENSE_BYTES_PER_TASK
    ):
        yield
        return
    spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, _DENSE_BYTES_PER_TASK)
    try:
        yield
    finally:
        if previous_size:
            spark.conf.set(_ADVISORY_PARTITION_SIZE_KEY, previous_size)
        else:
            spark.conf.unset(_ADVISORY_PARTITION_SIZE_KEY)


def with_columns_no_pushdown(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even when downstream steps filter on them.

    Predicate pushdown inlines a projected expression into each filter, but Catalyst cannot
    push a filter through the generator that produces the column.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return input_df.withColumn("_costly", F.array(fields)).select(
        *input_df.columns, F.inline_outer("_costly")
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _estimate_dense_partitions(source: DataFrame) -> int | None:
    leaves = source._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return None
    return max(
        _get_default_parallelism(source),
        min(size_bytes // _DENSE_BYTES_PER_TASK + 1, _MAX_TASKS),
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
