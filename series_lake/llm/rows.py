"""Join results back to a DataFrame with an arbitrary schema and possibly null or duplicate ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as top-level columns, replacing columns of the same name."""
    temp_column = unique_column_name(df, "result")
    df = df.withColumn(temp_column, struct_column)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


class KeyedRows:
    """A DataFrame with a 64-bit join ``key``, so results computed on a narrow projection can be joined back.

    The key is the id if all ids are unique, non-null integers. Otherwise it is a hash of the whole
    row, shared only by identical rows.
    """

    def __init__(self, df: DataFrame, id_column: str):
        self._unique = _has_unique_integer_ids(df.select(F.col(id_column).alias("id")))
        self._key_name = unique_column_name(df, "key")
        key = (
            F.col(id_column).cast("long")
            if self._unique
            else F.xxhash64(F.to_json(F.struct("*")))
        )
        self._rows = df.withColumn(self._key_name, key)

    def select(self, **columns: Column) -> DataFrame:
        """Select ``key`` and the given columns."""
        aliased_columns = (column.alias(name) for name, column in columns.items())
        return self._rows.select(F.col(self._key_name).alias("key"), *aliased_columns)

    def update(
        self, results_df: DataFrame, transform: Callable[[Column], Column]
    ) -> DataFrame:
        """Left join ``results_df`` and add the fields of ``transform(result)`` to every row.

        Each key must have at most one result. For unmatched rows, the result is null.
        """
        return self._join(self._rows, results_df, "left", transform)

    def without(self, results_df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in ``results_df``."""
        return self._join(self._rows, results_df, "left_anti")

    def pick(
        self, results_df: DataFrame, transform: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return one matching row per result, adding the fields of ``transform(result)`` if given."""
        df = self._rows if self._unique else self._rows.dropDuplicates([self._key_name])
        return self._join(df, results_df, "inner", transform)

    def _join(
        self, df: DataFrame, results_df: DataFrame, how: str, transform=None
    ) -> DataFrame:
        result_column = unique_column_name(df, "finding")
        nested_df = results_df.select(
            F.col("key").alias(self._key_name), F.struct("*").alias(result_column)
        )
        joined_df = df.join(nested_df, self._key_name, how)
        if transform:
            joined_df = with_struct_fields(joined_df, transform(F.col(result_column)))
        return joined_df.drop(self._key_name, result_column)


def _has_unique_integer_ids(ids: DataFrame) -> bool:
    if not isinstance(ids.schema["id"].dataType, IntegralType):
        return False
    return ids.groupBy("id").count().filter("id IS NULL OR count > 1").count() == 0
