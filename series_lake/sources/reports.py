"""CSV reports, published as ``<root>/run_date=YYYY-MM-DD/<name>.csv/<part files>``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from series_lake import schemas
from series_lake.functions.text import decode_utf8
from series_lake.sources.listing import list_objects
from series_lake.sources.report_files import parse_report_contents, with_run_date
from series_lake.sources.text_files import scan_ranges

# Standard CSV that preserves text exactly: quotes are doubled and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs in reports, so quoted empty fields are read as empty strings.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0\0"}


@dataclass(frozen=True)
class Report:
    """A report's name and schema. ``multiline`` indicates that values may contain line breaks."""

    name: str
    schema: str
    multiline: bool = False


BEST_YEAR_REPORT = Report(
    "report_best_year",
    "series_id string, best_year int, summed_value_for_best_year double",
)
JOINED_REPORT = Report("report_joined", f"{schemas.OBSERVATIONS}, population bigint")
LABELLED_BEST_YEAR_REPORT = Report(
    "report_labelled_best_year",
    "series_id string, title string, sector string, measure string, best_year int, "
    "summed_value_for_best_year double, population bigint",
    multiline=True,
)


def report_folder(root: str, report: Report, run_date: date | str) -> str:
    """Return the report's output folder for the given run date."""
    return f"{root}/run_date={run_date}/{report.name}.csv"


def write_report(
    df: DataFrame, root: str, report: Report, run_date: date, single_file: bool = False
) -> DataFrame:
    """Write a report, overwriting only its output for ``run_date``, and return the published rows.

    Set ``single_file`` for consumers that need one file. The report is still computed in parallel,
    but is written by a single task.
    """
    output_path = report_folder(root, report, run_date)
    df = df.select(*StructType.fromDDL(report.schema).names)
    if single_file:
        df = df.repartition(1)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(output_path)
    return read_published(df.sparkSession, root, report, run_date)


def write_report_history(df: DataFrame, folder: str, date_column: str) -> DataFrame:
    """Write each date's rows to ``<folder>/run_date=<date>/`` in a single pass.

    Partitions for dates not in ``df`` are left unchanged. Returns the published rows for all dates.
    """
    dated_df = df.withColumn("run_date", F.col(date_column))
    writer = (
        dated_df.hint("rebalance", "run_date")
        .write.partitionBy("run_date")
        .mode("overwrite")
    )
    writer.options(**_CSV_OPTIONS, partitionOverwriteMode="dynamic").csv(folder)
    reader = df.sparkSession.read.options(**_CSV_READ_OPTIONS)
    return reader.csv(folder, schema=dated_df.schema).drop("run_date")


def read_published(
    spark: SparkSession, root: str, report: Report, run_date: date
) -> DataFrame:
    """Read a report written by :func:`write_report`. Fails if a file's header does not match the schema."""
    reader = spark.read.options(
        **_CSV_READ_OPTIONS, multiLine=report.multiline, enforceSchema=False
    )
    return reader.csv(report_folder(root, report, run_date), schema=report.schema)


def read_report(
    spark: SparkSession, root: str, report: Report, run_date: date | None = None
) -> DataFrame:
    """Read one run's report, resolving columns by name from each file's header.

    Defaults to the latest run that has a file for this report, even if that file is empty.
    """
    listing_df = list_objects(spark, root, f"run_date={run_date}" if run_date else "")
    files_df = with_run_date(listing_df, report.name)
    run_date = run_date or files_df.agg(F.max("run_date")).first()[0]
    return _read_report_files(
        files_df.filter(F.col("run_date") == F.lit(run_date)), root, report
    )


def read_all_reports(spark: SparkSession, root: str, report: Report) -> DataFrame:
    """Union all runs of a report by column name, keeping duplicate rows."""
    return _read_report_files(
        with_run_date(list_objects(spark, root), report.name), root, report
    )


def _read_report_files(files_df: DataFrame, root: str, report: Report) -> DataFrame:
    if report.multiline:
        raise ValueError(f"{report.name} may hold line breaks; use read_published")
    ranges_df = scan_ranges(
        files_df.select("object_key", "path", "size_bytes"), root, repeat_header=True
    )
    contents_df = ranges_df.select(
        "object_key", decode_utf8(F.col("bytes")).alias("content")
    )
    return parse_report_contents(contents_df, report.name, report.schema)
