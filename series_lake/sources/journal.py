"""Crash-safe rewrites of a table's year partitions.

Overwriting a year partition is not atomic, and its rows have no other copy. New partitions are
therefore staged in a write-ahead journal first, and an interrupted overwrite is replayed from the
journal before the next rewrite starts. The journal is stored inside the table directory, where
readers ignore it and a full rebuild replaces it along with the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.sources.folders import Folder
from series_lake.sources.tables import replace_year_files, replace_years, write_table


def begin_rewrite(spark: SparkSession, path: str) -> Folder:
    """Replay the last rewrite if it was staged but not published, and return the next journal entry."""
    journal = Folder(spark, path) / "_journal"
    last_merge_id = max(map(int, journal.partition_values("merge")), default=0)
    last_entry = journal / f"merge={last_merge_id}"
    if (last_entry / "years").is_complete() and not last_entry.is_complete():
        _publish(spark.read.parquet((last_entry / "years").path), last_entry, path)
    return journal / f"merge={last_merge_id + 1}"


def commit_rewrite(df: DataFrame, entry: Folder, path: str) -> DataFrame:
    """Stage ``df``, overwrite the matching year partitions, and return the staged rows.

    Two columns are kept only in the journal: ``origin``, an annotation, and ``file_no``, which assigns
    each year's rows to numbered, equally sized files ordered by series.
    """
    staged_df = write_table(df, (entry / "years").path)
    (entry / "years").mark_complete()
    _publish(staged_df, entry, path)
    return staged_df


def _publish(staged_df: DataFrame, entry: Folder, path: str) -> None:
    output_df = staged_df.drop("origin")
    if "file_no" in output_df.columns:
        (max_rows_per_file,) = (
            output_df.groupBy("year", "file_no").count().agg(F.max("count")).first()
        )
        replace_year_files(output_df, path, max_rows_per_file or 1)
    else:
        replace_years(output_df, path)
    entry.mark_complete()
