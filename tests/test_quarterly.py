"""Test quarterly time series operations and the resolution of series replacement chains."""

import random

from series_lake import schemas
from series_lake.operators import quarterly
from series_lake.operators.cycles import find_turning_points
from series_lake.operators.replacements import resolve_replacements, splice_series
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    observations,
    make_points_df,
    make_quarterly_rows,
)


def make_successor_catalog_df(spark, successors):
    rows = [
        (series_id, None, None, None, None, successor_id)
        for series_id, successor_id in successors.items()
    ]
    return make_df(spark, rows, schemas.SERIES_CATALOG)


def test_points_average_duplicates_and_drop_invalid_rows(spark):
    rows = [("A", "Q01", 2020, value) for value in (1.0, 1.0, 4.0, NAN, INF, None)]
    rows += [("A", period, 2020, 9.0) for period in ("Q05", "q02", "Q2", "M01", None)]
    rows += [(None, "Q01", 2020, 9.0), ("A", "Q01", None, 9.0)]
    assert_same_rows(make_points_df(spark, rows).drop("tick"), [("A", 2020, 1, 2.0)])


def test_resampling_prefers_quarterly_value_and_requires_all_three_months(spark):
    rows = [
        ("A", f"M{month:02d}", 2020, float(month))
        for month in (1, 2, 3, 4, 5, 10, 11, 12, 12)
    ]
    result_df = quarterly.resample_to_quarters(
        observations(spark, [*rows, ("A", "Q01", 2020, 7.0)])
    )
    assert_same_rows(
        result_df, [("A", 2020, 1, 7.0, "quarter"), ("A", 2020, 4, 11.0, "months")]
    )


def test_growth_rates_and_rolling_mean_use_calendar_windows_across_gaps(spark):
    points_df = make_points_df(
        spark, make_quarterly_rows("A", 2020, [-4, 0, None, 2, 3, 5])
    )
    assert_same_rows(
        quarterly.compute_growth_rates(points_df).select("value", "qoq_pct", "yoy_pct"),
        [(-4.0, None, None), (0.0, 100.0, None), (2.0, None, None), (3.0, 50.0, 175.0)]
        + [(5.0, 200 / 3, None)],
    )
    assert_same_rows(
        quarterly.rolling_mean(points_df).select("value", "n_points", "rolling_mean"),
        [
            (-4.0, 1, -4.0),
            (0.0, 2, -2.0),
            (2.0, 3, -2 / 3),
            (3.0, 3, 5 / 3),
            (5.0, 3, 10 / 3),
        ],
    )


def test_sector_index_ignores_scale_and_series_entry_and_restarts_after_gap(spark):
    rows = make_quarterly_rows("small", 2020, [1, 2, 8, None, 5, 10])
    rows += make_quarterly_rows(
        "newcomer", 2020, [None, 1e6, 1e6]
    ) + make_quarterly_rows("rate", 2020, [-1, 0, 1])
    rows += make_quarterly_rows("unlabelled", 2020, [1, 9])
    catalog_rows = [
        (name, None, "retail", "pay", None, None)
        for name in ("small", "newcomer", "rate")
    ]
    catalog_df = make_df(spark, catalog_rows, schemas.SERIES_CATALOG)
    result_df = quarterly.compute_sector_growth_index(
        make_points_df(spark, rows), catalog_df, signed_share=0.5
    )
    assert_same_rows(
        result_df.filter("sector = 'retail' AND basis = 'ratio'").drop(
            "measure", "sector", "basis"
        ),
        [
            (2020, 2, 1, 1, 100.0, 200.0, 2020, 1),
            (2020, 3, 2, 1, 100.0, 400.0, 2020, 1),
            (2021, 2, 1, 1, 100.0, 200.0, 2021, 1),
        ],
    )
    assert_same_rows(
        result_df.filter("sector IS NULL").select("measure", "index_value"),
        [(None, 900.0)],
    )


def test_sector_index_chains_signed_measures_by_differences(spark):
    rows = make_quarterly_rows("A", 2020, [0.1, -2, 3]) + make_quarterly_rows(
        "B", 2020, [None, 0, 1]
    )
    catalog_df = make_df(
        spark,
        [(name, None, "retail", "rate", None, None) for name in "AB"],
        schemas.SERIES_CATALOG,
    )
    result_df = quarterly.compute_sector_growth_index(
        make_points_df(spark, rows), catalog_df
    )
    assert_same_rows(
        result_df.select("quarter", "n_series", "basis", "change", "index_value"),
        [(2, 1, "difference", -2.1, -2.1), (3, 2, "difference", 3.0, 0.9)],
    )


def test_turning_points_alternate_and_do_not_span_gaps(spark):
    values = [1, 2, 9, 3, 3, 3, 9, 4, 0, 1, 2, None, 0, 0, 7, 1, 2, 8, 1]
    assert_same_rows(
        find_turning_points(
            make_points_df(spark, make_quarterly_rows("A", 2020, values))
        ).drop("series_id"),
        [
            (2020, 3, "peak", 9.0, None, None),
            (2022, 1, "trough", 0.0, 6, -9.0),
            (2023, 3, "peak", 7.0, None, None),
        ],
    )


def test_all_gaps_are_detected_but_only_short_gaps_are_interpolated(spark):
    max_year = 2**31 - 1
    rows = make_quarterly_rows("A", 2020, [0, *[None] * 4, 10, *[None] * 5, 1])
    points_df = make_points_df(spark, [*rows, ("A", "Q01", max_year, 1.0)])
    assert_same_rows(
        quarterly.find_gaps(points_df).drop("series_id"),
        [(2020, 2, 2021, 1, 4), (2021, 3, 2022, 3, 5)]
        + [(2023, 1, max_year - 1, 4, (max_year - 2023) * 4)],
    )
    assert_same_rows(
        quarterly.fill_gaps(points_df)
        .filter("filled")
        .select("year", "quarter", "value"),
        [(2020, 2, 2.0), (2020, 3, 4.0), (2020, 4, 6.0), (2021, 1, 8.0)],
    )


def test_rebasing_requires_four_positive_base_year_values(spark):
    rows = make_quarterly_rows("good", 2017, [1, 2, 2, 3, -8])
    rows += make_quarterly_rows("zero", 2017, [1, 0, 1, 1]) + make_quarterly_rows(
        "gap", 2017, [1, None, 1, 1]
    )
    result_df = quarterly.rebase(make_points_df(spark, rows)).select(
        "series_id", "index_value"
    )
    assert_same_rows(
        result_df, [("good", value) for value in (50.0, 100.0, 100.0, 150.0, -400.0)]
    )


def test_outlier_detection_requires_min_points_and_nonzero_mad(spark):
    rows = make_quarterly_rows("A", 2020, [1, 2, 3, 4, 5, 6, 7, 100])
    rows += make_quarterly_rows("short", 2020, [1, 2, 3, 100]) + make_quarterly_rows(
        "flat", 2020, [1] * 8 + [9]
    )
    assert_same_rows(
        quarterly.detect_outliers(make_points_df(spark, rows)),
        [("A", 2021, 4, 100.0, 4.5, 2.0, 0.6745 * 95.5 / 2)],
    )


def test_seasonal_adjustment_recovers_linear_trend(spark):
    seasonal_pattern = [3.0, -1.0, 2.0, -4.0]
    values = [None if t == 13 else 2 * t + seasonal_pattern[t % 4] for t in range(16)]
    rows = make_quarterly_rows("A", 2020, values) + make_quarterly_rows(
        "short", 2020, values[:7]
    )
    assert_same_rows(
        quarterly.adjust_for_seasonality(make_points_df(spark, rows)).select(
            "series_id", "adjusted", "seasonal"
        ),
        [("A", 2.0 * t, seasonal_pattern[t % 4]) for t in range(16) if t != 13],
    )


def resolve_successor_chain(successors, series_id):
    visited = [series_id]
    while (successor_id := successors.get(visited[-1])) is not None:
        if successor_id in visited:
            return "loop", None, None
        visited.append(successor_id)
    return (
        "current" if visited[-1] in successors else "unknown",
        visited[-1],
        len(visited) - 1,
    )


def test_resolved_replacements_match_sequential_traversal(spark):
    rng = random.Random(5)
    successors = {f"chain{n}": f"chain{n + 1}" for n in range(150)}
    successors |= {f"ring{n}": f"ring{(n + 1) % 7}" for n in range(7)}
    successors |= {"self": "self", "tail": "ring3", "live": None, "blank": ""}
    candidate_ids = [None, "LIVE", *successors, *(f"r{n}" for n in range(300))]
    successors |= {f"r{n}": rng.choice(candidate_ids) for n in range(300)}
    assert_same_rows(
        resolve_replacements(make_successor_catalog_df(spark, successors)),
        [
            (series_id, *resolve_successor_chain(successors, series_id))
            for series_id in successors
        ],
    )


def test_splice_takes_each_quarter_from_series_with_fewest_hops(spark):
    successors = {
        "new": None,
        "mid2": "new",
        "mid1": "new",
        "a_old": "mid1",
        "loop": "loop",
    }
    lengths = {"new": 1, "mid1": 2, "mid2": 3, "a_old": 4, "loop": 1, "unlisted": 1}
    rows = [
        row
        for name, n in lengths.items()
        for row in make_quarterly_rows(name, 2020, [n] * n)
    ]
    spliced_df = splice_series(
        make_points_df(spark, rows),
        resolve_replacements(make_successor_catalog_df(spark, successors)),
    )
    assert_same_rows(
        spliced_df.select("current_id", "quarter", "source_id"),
        [("new", 1, "new"), ("new", 2, "mid1"), ("new", 3, "mid2"), ("new", 4, "a_old")]
        + [("loop", 1, "loop"), ("unlisted", 1, "unlisted")],
    )
