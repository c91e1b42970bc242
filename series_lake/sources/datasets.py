"""Read the named tables in a data directory with their declared schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from series_lake import schemas
from series_lake.execution import is_small, read_dense
from series_lake.sources.folders import Folder

_BATCH_BYTES_PER_CORE = 512 << 20
_DENSE_DATASETS = {"series_lines"}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    return _open(
        spark,
        name,
        lambda session: session.read.schema(schemas.DATASETS[name]).parquet(path),
    )


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, spread_by: Column | None = None
) -> DataFrame:
    """Read a dataset as a file stream, with micro-batches sized for the cluster.

    A table too small to provide one input split per core is repartitioned by ``spread_by``, if given.
    """
    path = f"{data_dir}/{name}.parquet"
    if Folder(spark, path).is_file():
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    num_cores = spark.sparkContext.defaultParallelism

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(schemas.DATASETS[name])
        return reader.option(
            "maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE
        ).parquet(path)

    stream = _open(spark, name, read_stream)
    if spread_by is not None and is_small(read_dataset(spark, data_dir, name)):
        return stream.repartition(num_cores, spread_by)
    return stream


def _open(
    spark: SparkSession, name: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    return read_dense(spark, read_fn) if name in _DENSE_DATASETS else read_fn(spark)
