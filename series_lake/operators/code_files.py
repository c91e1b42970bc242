"""Parse the tab-separated catalogs and code lists that statistical offices publish with their data files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup


def parse_code_lines(lines: DataFrame) -> DataFrame:
    """Unpivot lines to one ``object_key, line_no, position, code, field, value`` row per column after the first.

    The input columns are ``object_key, line_no, line, is_text``. A file is parsed only if every line
    is text and its first line, the header, contains a tab. Fields are trimmed, empty and missing
    fields become null, and fields beyond the header's columns are ignored. Blank lines are skipped.
    """
    is_header = F.col("line_no") == 1
    headers = (
        lines.filter(is_header | ~F.col("is_text"))
        .groupBy("object_key")
        .agg(
            F.max(F.when(is_header, F.col("line"))).alias("header"),
            F.bool_and("is_text").alias("is_text"),
        )
        .filter(F.col("is_text") & F.col("header").contains("\t"))
        .select("object_key", _split_fields("header").alias("names"))
    )
    data_rows = lines.filter(~is_header & F.col("line").rlike(r"[^ \t]")).join(
        prepare_lookup(headers), "object_key"
    )
    cells = data_rows.select("*", _split_fields("line").alias("fields")).select(
        "*", F.posexplode("names").alias("at", "field")
    )
    return cells.filter(F.col("at") > 0).select(
        "object_key",
        "line_no",
        (F.col("at") + 1).alias("position"),
        F.get("fields", 0).alias("code"),
        "field",
        F.get("fields", "at").alias("value"),
    )


def _split_fields(line_col: str) -> Column:
    return F.transform(
        F.split(line_col, "\t"), lambda field: F.nullif(F.trim(field), F.lit(""))
    )
