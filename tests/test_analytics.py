"""Tests for best-year selection, summaries, joins and ranking with null, NaN and missing data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from series_lake import schemas
from series_lake.operators import (
    best_year,
    enrichment,
    population,
    ranking,
    sampling,
    summaries,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    january,
    observations,
    make_quarterly_rows,
)

POPULATION_ROWS = [(2018, 10), (2018, 20), (2020, None), (2021, 0), (None, 5)]


def catalog(spark, entries):
    """Build a series catalog DataFrame from ``(series_id, sector, measure)`` tuples."""
    rows = [
        (series_id, "f/", sector, measure, "", None)
        for series_id, sector, measure in entries
    ]
    return make_df(spark, rows, schemas.SERIES_CATALOG)


def test_best_year_ranks_nan_first_null_last_and_breaks_ties_by_latest_year(spark):
    cases = {
        "tie": ([(2018, 1.5), (2018, 2.5), (2019, 4.0), (None, 4.0)], 2019, 4.0),
        "negative": ([(2018, -1.0), (2019, None)], 2018, -1.0),
        "blank": ([(2018, None), (2019, None), (None, None)], 2019, None),
        "nan": ([(2018, NAN), (2018, 1.0), (2019, INF)], 2018, NAN),
        "undated": ([(None, 2.0), (2019, 1.0)], None, 2.0),
        None: ([(2018, 1.0), (2018, 1.0), (2019, 1.5)], 2018, 2.0),
    }
    rows = [
        (series_id, "Q05", *row)
        for series_id, (values, *_) in cases.items()
        for row in values
    ]
    expected = [
        (series_id, year, total) for series_id, (_, year, total) in cases.items()
    ]
    assert_same_rows(best_year.best_year(observations(spark, rows)), expected)


def test_best_complete_years_ignore_annual_rows_duplicates_and_incomplete_years(spark):
    rows = make_quarterly_rows("A", 2016, [1] * 4 + [2] * 8 + [3] * 4 + [9, 9, 9, NAN])
    rows += [("A", "Q05", 2016, 100.0), *[("A", "Q01", 2016, 1.0)] * 9]
    assert_same_rows(
        best_year.select_best_complete_years(observations(spark, rows)),
        [("A", 1, 2019, 12.0, 4), ("A", 2, 2018, 8.0, 4), ("A", 3, 2017, 8.0, 4)],
    )


def test_summary_counts_years_and_excludes_nan_from_mean(spark):
    rows = [
        ("b", "Q01", 2018, NAN),
        ("b", "Q01", 2020, None),
        ("b", "Q01", None, 3.0),
        *[("B", "Q01", 2019, 1.0)] * 2,
        ("C", None, None, None),
        (None, "Q01", 2019, 1.0),
    ]
    summary_df = summaries.summarize_series(observations(spark, rows))
    expected = [
        ("B", 2019, 2019, 2, 1.0),
        ("b", 2018, 2020, 2, 3.0),
        ("C", None, None, 0, None),
    ]
    assert_same_rows(summary_df, expected)
    assert_same_rows(
        summaries.select_top_series(summary_df, 2),
        [(1, *expected[0]), (2, *expected[1])],
    )


def test_preview_sorts_by_code_point_with_nan_and_nulls_last(spark):
    rows = [("\uffff", "Q02", 1, value) for value in (INF, NAN, None)]
    rows += [
        ("\uffff", "Q01", None, 0.0),
        ("\U00010000", "Q01", 1, 0.0),
        (None, "Q01", 1, 0.0),
    ]
    result_df = summaries.preview(observations(spark, rows[::-1]))
    assert_same_rows(
        result_df, [(position, *row) for position, row in enumerate(rows[:5], start=1)]
    )


def test_top_n_positions_are_sequential_when_limit_exceeds_row_count(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = ranking.top_n_rows(spark.range(0, 3, 1, 3), 10, F.desc("id"))
    assert_same_rows(result_df, [(1, 2), (2, 1), (3, 0)])


def test_population_joins_differ_on_duplicate_and_missing_years(spark):
    years = [2017, 2018, 2020, 2021, None]
    observations_df = observations(spark, [("A", "Q01", year, 2.0) for year in years])
    population_df = make_df(spark, POPULATION_ROWS, schemas.YEARLY_POPULATION)
    assert_same_rows(
        enrichment.enrich_by_year(observations_df, population_df).select(
            "year", "population"
        ),
        [(2017, None), (2018, 10), (2018, 20), (2020, None), (2021, 0), (None, None)],
    )
    assert_same_rows(
        enrichment.enrich_as_of_year(observations_df, population_df).select(
            "year", "population_year", "population"
        ),
        [
            (2017, None, None),
            (2018, 2018, 20),
            (2020, 2018, 20),
            (2021, 2021, 0),
            (None, None, None),
        ],
    )
    assert_same_rows(
        enrichment.compute_value_per_capita(observations_df, population_df).select(
            "year", "per_million"
        ),
        [(2017, None), (2018, 100_000.0), (2020, None), (2021, None)],
    )


def test_correlation_is_null_for_a_constant_series(spark):
    years = range(1990, 2020)
    rng = random.Random(2)
    values = [rng.gauss(1e6, 1) for _ in years]
    rows = [("noisy", "Q01", year, value) for year, value in zip(years, values)]
    rows += [("flat", "Q01", year, 0.1) for year in years for _ in range(year % 7 + 1)]
    rows += [("short", "Q01", year, float(year)) for year in (1989, 1990, 1991)]
    population_df = make_df(
        spark, [(year, year**2) for year in years], schemas.YEARLY_POPULATION
    )
    expected_corr = np.corrcoef(values, [year**2 for year in years])[0, 1]
    assert_same_rows(
        enrichment.compute_population_correlation(
            observations(spark, rows).repartition(5), population_df
        ),
        [("noisy", 30, expected_corr), ("flat", 30, None)],
    )


def test_rollup_distinguishes_null_sector_from_subtotal(spark):
    rows = [("A", "Q01", 2020, 1.0), ("A", "Q02", 2020, 2.0), ("B", None, 2020, 6.0)]
    catalog_df = catalog(spark, [("A", "retail", "pay"), ("B", None, "pay")])
    assert_same_rows(
        summaries.rollup_by_sector_year(observations(spark, rows), catalog_df).drop(
            "measure"
        ),
        [
            ("sector_year", "retail", 2020, 1, 2, 1.5),
            ("sector_year", None, 2020, 1, 1, 6.0),
            ("sector", "retail", None, 1, 2, 1.5),
            ("sector", None, None, 1, 1, 6.0),
            ("year", None, 2020, 2, 3, 3.0),
            ("all", None, None, 2, 3, 3.0),
        ],
    )


@pytest.mark.parametrize("n_slices", [1, 23])
def test_sliced_ranks_match_brute_force_with_ties_across_slices(spark, n_slices):
    rng = random.Random(3)
    rows = [
        (
            rng.choice("aaaabc"),
            rng.choice([0.0, -0.0, 5.0, float(rng.randint(-40, 40))]),
            row_id,
        )
        for row_id in range(900)
    ]
    df = make_df(spark, rows, "peers string, value double, number int")
    expected = [
        (
            group,
            value,
            row_id,
            1
            + sum(
                other_group == group and other_value > value
                for other_group, other_value, _ in rows
            ),
            sum(other_group == group for other_group, _, _ in rows),
        )
        for group, value, row_id in rows
    ]
    assert_same_rows(
        ranking.rank_descending(df, ["peers"], "value", "number", n_slices), expected
    )


def test_estimated_quantiles_are_within_one_percent_rank_error(spark):
    rng = np.random.default_rng(4)
    groups = {size: rng.lognormal(size=size) for size in (1, 2, 10, 21, 101, 30_000)}
    rows = [
        (None, None, size, value)
        for size, values in groups.items()
        for value in [*values, NAN]
    ]
    actual = summaries.estimate_value_quantiles(
        observations(spark, rows).repartition(4)
    ).collect()
    assert {row.year: row.n_values for row in actual} == {size: size for size in groups}
    for row in actual:
        values = groups[row.year]
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.01
                <= quantile
                <= np.mean(values <= estimate) + 0.01
            )


def test_estimated_cardinality_deduplicates_keys_across_ingest_dates(spark):
    rows = [
        (january(day), f"S{series_number}", year, None)
        for day in (1, 2)
        for series_number in range(5_000 * day, 5_000 * day + 10_000)
        for year in (2020, None)
    ]
    df = make_df(
        spark, rows, "ingest_date date, series_id string, year int, period string"
    )
    actual = {
        row.ingest_date: row[1:]
        for row in summaries.estimate_landed_cardinality(df).collect()
    }
    assert actual.keys() == {january(1), january(2), None}
    assert actual[january(1)] == (
        20_000,
        pytest.approx(10_000, 0.03),
        pytest.approx(20_000, 0.03),
    )
    assert actual[None] == (
        40_000,
        pytest.approx(15_000, 0.03),
        pytest.approx(30_000, 0.03),
    )


def test_sample_is_deterministic_keeps_whole_series_and_covers_every_sector(spark):
    sector_sizes = {"large": 2000, "small": 3, "single": 1, None: 2}
    entries = [
        (f"{sector}{n}", sector, None)
        for sector, size in sector_sizes.items()
        for n in range(size)
    ]
    rows = [(series_id, "Q01", 2020, 1.0) for series_id, _, _ in entries] * 2
    first_sample, second_sample = (
        sampling.sample_series(
            observations(spark, input_rows), catalog(spark, entries[:-1])
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(first_sample, second_sample)
    assert set(Counter(first_sample).values()) == {2}
    sampled_counts = Counter(row.sector for row in set(first_sample))
    assert (
        sampled_counts.keys() == sector_sizes.keys()
        and 160 < sampled_counts["large"] < 240
    )


def test_population_summary_and_projection_with_constant_growth_rate(spark):
    rows = [("a", 2000 + offset, 1000 * 2**offset) for offset in (0, 1, 3)]
    rows += [("a", 2003, 1), ("a", 2004, 0), ("a", None, 5), ("b", 2000, 7)]
    population_df = make_df(spark, rows, schemas.FEED_POPULATION)
    expected_stddev = float(np.std([1000, 2000, 8000], ddof=1))
    assert_same_rows(
        population.summarize_population(population_df),
        [
            ("a", 3, 2000, 2003, 11000 / 3, expected_stddev, 2.0),
            ("b", 1, 2000, 2000, 7.0, None, None),
        ],
    )
    assert_same_rows(
        population.project_population(population_df),
        [("a", 2004, 16000.0), ("a", 2005, 32000.0), ("a", 2006, 64000.0)],
    )
