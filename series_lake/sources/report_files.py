"""Parse CSV report files whose schemas differ from file to file.

Spark's CSV reader applies one column order to all files. This module parses each line using the
header of its own file, which is equivalent to a union by column name.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from series_lake.execution import with_columns_no_pushdown
from series_lake.functions.numbers import cast_lenient
from series_lake.functions.text import split_csv_line, csv_value


def below(files_df: DataFrame, prefix: str) -> DataFrame:
    """Filter to files under the report root ``prefix`` and make their keys relative, as this module expects."""
    filtered_df = files_df.filter(F.col("object_key").startswith(f"{prefix}/"))
    return filtered_df.withColumn(
        "object_key", F.substr("object_key", F.lit(len(prefix) + 2))
    )


def with_run_date(files_df: DataFrame, report_name: str) -> DataFrame:
    """Filter to one report's files and add ``run_date``, excluding marker, checksum and temporary files."""
    folder_pattern = (
        rf"^run_date=((?!0000)\d{{4}}-\d\d-\d\d)/{re.escape(report_name)}\.csv/"
    )
    run_date = F.regexp_extract("object_key", rf"{folder_pattern}[^_.]", 1).try_cast(
        "date"
    )
    return files_df.withColumn("run_date", run_date).filter(
        F.col("run_date").isNotNull()
    )


def parse_report_contents(
    files_df: DataFrame, report_name: str, schema: str
) -> DataFrame:
    """Parse ``object_key, content`` rows into typed report rows with a ``run_date`` column."""
    lines = F.regexp_extract_all("content", F.lit(r"[^\r\n]+"), 0)
    files_df = with_columns_no_pushdown(
        with_run_date(files_df, report_name), lines=lines
    )
    lines_df = files_df.select(
        "run_date",
        _parse_header(F.get("lines", 0)).alias("names"),
        F.slice("lines", 2, F.size("lines")).alias("lines"),
    )
    return _cast_to_schema(lines_df.withColumn("line", F.explode("lines")), schema)


def _parse_header(header: Column) -> Column:
    return F.transform(
        split_csv_line(F.regexp_replace(header, r"^\ufeff", "")), csv_value
    )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    target_schema = StructType.fromDDL(schema)
    string_cols = {
        name: csv_value(
            F.get("fields", F.array_position("names", name).cast("int") - 1)
        )
        for name in target_schema.names
    }
    df = df.select("run_date", "names", split_csv_line("line").alias("fields"))
    typed_cols = (
        cast_lenient(F.col(c.name), c.dataType.simpleString()).alias(c.name)
        for c in target_schema
    )
    return with_columns_no_pushdown(df, **string_cols).select("run_date", *typed_cols)
