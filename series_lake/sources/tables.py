"""Read and write Parquet tables, either unpartitioned or partitioned by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    df.write.mode("overwrite").options(**options).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def write_yearly_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire year-partitioned table, dropping years not in ``df``, and read it back."""
    _write_year_partitions(df, path, "static")
    return read_table(df.sparkSession, path, df.schema)


def replace_years(df: DataFrame, path: str) -> None:
    """Overwrite the year partitions present in ``df``, leaving other partitions untouched."""
    _write_year_partitions(df, path, "dynamic")


def replace_year_files(df: DataFrame, path: str, rows_per_file: int) -> None:
    """Like :func:`replace_years`, but write one file per year and ``file_no``, sorted by series.

    Every file in a year except the last must have exactly ``rows_per_file`` rows, because a task
    that writes several files rolls over to the next one at that row count.
    """
    sorted_df = df.repartition("year", "file_no").sortWithinPartitions(
        "year", "file_no", F.asc_nulls_last("series_id")
    )
    writer = sorted_df.drop("file_no").write.partitionBy("year").mode("overwrite")
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    ).parquet(path)


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a table with columns in schema order. Partition columns keep their types, even when empty."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _write_year_partitions(df: DataFrame, path: str, overwrite_mode: str) -> None:
    # Rebalancing coalesces small year partitions into one task and splits skewed ones across many.
    writer = df.hint("rebalance", "year").write.partitionBy("year")
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
