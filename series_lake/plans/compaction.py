"""Compact an observation table's small files into fewer files sorted by series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_lake import schemas
from series_lake.functions.numbers import is_finite
from series_lake.operators.numbering import assign_row_numbers
from series_lake.sources.journal import begin_rewrite, commit_rewrite
from series_lake.sources.tables import read_table

ROWS_PER_FILE = 100_000


def compact_table(
    spark: SparkSession,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    schema: str = schemas.OBSERVATIONS,
) -> DataFrame:
    """Compact the year-partitioned table at ``path`` using ``schema``; return statistics for the new files.

    Each partition is sorted by series ID, nulls last, so queries for one series can skip files.
    Every file but a partition's last holds ``rows_per_file`` rows. No row is lost, added or changed,
    even if the job is interrupted and rerun.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row")
    journal_entry = begin_rewrite(spark, path)
    df = read_table(spark, path, schema)
    series_order = F.asc_nulls_last("series_id")
    # Salt the range key with a row hash so a skewed series can be split across tasks.
    partitioned = df.repartitionByRange("year", series_order, F.xxhash64(*df.columns))
    numbered = assign_row_numbers(
        partitioned, F.coalesce(F.col("year").cast("string"), F.lit("")), series_order
    )
    commit_rewrite(
        numbered.select(
            "row.*", F.floor(F.col("number") / rows_per_file).alias("file_no")
        ),
        journal_entry,
        path,
    )
    return describe_files(spark, path, schema)


def describe_files(
    spark: SparkSession, path: str, schema: str = schemas.OBSERVATIONS
) -> DataFrame:
    """Return the row count, finite value count and series ID range of each data file, numbered per year."""
    file_stats = (
        spark.read.schema(schema)
        .parquet(path)
        .groupBy("year", F.col("_metadata.file_path").alias("file"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_finite("value")).alias("n_values"),
            F.min("series_id").alias("first_id"),
            F.max("series_id").alias("last_id"),
            F.bool_or(F.isnull("series_id")).alias("has_nulls"),
        )
    )
    year_window = Window.partitionBy("year").orderBy(
        F.asc_nulls_last("first_id"), "last_id", "has_nulls", F.desc("n_rows"), "file"
    )
    file_no = F.row_number().over(year_window).alias("file_no")
    return file_stats.select(
        "year", file_no, "n_rows", "n_values", "first_id", "last_id"
    )
