"""Streaming job that incrementally updates the best-year report as observations arrive."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from series_lake.operators.best_year import select_best_year
from series_lake.sources.reports import BEST_YEAR_REPORT
from series_lake.streaming.job import StreamJob, UpsertTable

# pandas cannot distinguish null from NaN, so a null year is encoded as a sentinel outside the int32
# range, and a count of non-null values determines whether a sum is null.
_NULL_YEAR_SENTINEL = 2**31
_TOTALS_SCHEMA = "years array<bigint>, sums array<double>, counts array<bigint>"


class BestYearJob(StreamJob):
    """Stores each series' yearly totals as a single state value and re-ranks them when they change.

    All totals are retained, because a negative value can make any other year the best year. Each
    micro-batch reads state only for the series it contains.
    """

    def writer(self, observations_df: DataFrame) -> DataStreamWriter:
        values_df = observations_df.select(
            "series_id",
            F.coalesce("year", F.lit(_NULL_YEAR_SENTINEL)).alias("year"),
            "value",
        )
        partial_sums_df = values_df.mapInArrow(
            _preaggregate_batches,
            "series_id string, year bigint, sum double, count bigint",
        )
        updates_df = partial_sums_df.groupBy("series_id").applyInPandasWithState(
            _update_totals_state,
            f"series_id string, {_TOTALS_SCHEMA}",
            _TOTALS_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        return self._on_update(updates_df, self._rank)

    def read(self) -> DataFrame:
        return self._report().read()

    def _rank(self, updates_df: DataFrame, batch_id: int) -> None:
        totals_df = updates_df.select(
            "series_id", F.inline(F.arrays_zip("years", "sums", "counts"))
        ).select(
            "series_id",
            F.col("years").try_cast("int").alias("year"),
            F.when(F.col("counts") > 0, F.coalesce("sums", F.lit(float("nan")))).alias(
                "year_sum"
            ),
        )
        self._report().upsert(select_best_year(totals_df), batch_id)

    def _report(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/report", BEST_YEAR_REPORT.schema, "series_id"
        )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate to reduce hot-key skew, since Spark has no map-side combine for stateful functions."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["series_id", "year"], use_threads=False)
        partial_sums = grouped.aggregate([("value", "sum"), ("value", "count")])
        yield from partial_sums.rename_columns(
            {"value_sum": "sum", "value_count": "count"}
        ).to_batches()


def _update_totals_state(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    totals = (
        {year: sum_and_count for year, *sum_and_count in zip(*state.get)}
        if state.exists
        else {}
    )
    for pdf in parts:
        for _, year, partial_sum, partial_count in pdf.to_numpy().tolist():
            total_sum, total_count = totals.get(year, (0.0, 0))
            totals[year] = (
                total_sum + partial_sum if partial_count else total_sum
            ), total_count + partial_count
    new_state = list(totals), *map(list, zip(*totals.values()))
    state.update(new_state)
    yield pd.DataFrame(
        [(*key, *new_state)],
        columns=["series_id", "years", "sums", "counts"],
        dtype=object,
    )
