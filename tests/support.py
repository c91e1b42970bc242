"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from series_lake import schemas
from series_lake.operators.quarterly import aggregate_quarterly_points

NAN = float("nan")
INF = float("inf")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def observations(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(series_id, period, year, value)`` rows."""
    return make_df(spark, rows, schemas.OBSERVATIONS)


def make_points_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Aggregate observation rows into a DataFrame of quarterly points."""
    return aggregate_quarterly_points(observations(spark, rows))


def make_quarterly_rows(
    series_id: str, first_year: int, values: Iterable[float | None]
) -> list[tuple]:
    """Build observation rows for consecutive quarters, skipping quarters whose value is None."""
    return [
        (series_id, f"Q0{index % 4 + 1}", first_year + index // 4, float(value))
        for index, value in enumerate(values)
        if value is not None
    ]


def key(feed: str, day: int, name: str = "pr.data.1.AllData") -> str:
    """Return the object key of a file ingested on the given day of January 2026."""
    return f"{feed}/ingest_dt=2026/01/{day:02d}/{name}"


def january(day: int) -> date:
    return date(2026, 1, day)


def make_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build an ``(object_key, line_no, line)`` row for each line of each file."""
    return [
        (object_key, line_no, line)
        for object_key, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def write_files(root: str | Path, files: Mapping[str, str | bytes]) -> None:
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())


def read_files(root: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under ``root``, keyed by relative path."""
    paths = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each dataset to ``data_dir`` as Parquet. Datasets omitted from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.DATASETS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the datasets in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. NaN equals NaN, and doubles are compared with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        (index, math.isnan(value), 0 if math.isnan(value) else value)
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return non_float_keys, float_keys


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    def values_approx_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return len(row) == len(other) and all(map(values_approx_equal, row, other))
