"""Test the models against NumPy reference implementations, synthetic patterns and holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from series_lake import schemas
from series_lake.models import (
    breaks,
    forecast,
    neighbors,
    revision_risk,
    shapes,
    trends,
    year_index,
)
from series_lake.models.benchmarking import align_to_annual
from series_lake.operators.revisions import build_cell_history
from series_lake.queries import models
from series_lake.queries.inputs import read_points
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    key,
    make_line_rows,
    observations,
    make_points_df,
    make_quarterly_rows,
)


def make_series_points_df(spark, values_by_series, first_year):
    rows = [
        row
        for name, values in values_by_series.items()
        for row in make_quarterly_rows(name, first_year, values)
    ]
    return make_points_df(spark, rows)


def test_linear_trends_for_linear_constant_and_short_series(spark):
    values_by_series = {
        "line": [1, 2, None, *range(4, 11)],
        "flat": [126.1] * 107,
        "short": range(7),
    }
    result_df = trends.fit_linear_trends(
        make_series_points_df(spark, values_by_series, 1990).repartition(7)
    )
    assert_same_rows(
        result_df, [("line", 9, 4.0, 10.0, 1.0), ("flat", 107, 0.0, 126.1, None)]
    )


def test_hp_trends_are_fitted_per_contiguous_segment(spark):
    rng = np.random.default_rng(7)
    segments = [1e6 + rng.normal(size=length).cumsum() for length in (8, 7, 9, 15, 300)]
    values = [value for segment in segments for value in (*segment, NAN)]
    expected = []
    for segment in segments:
        if len(segment) >= 8:
            second_diff = np.diff(np.eye(len(segment)), 2, axis=0)
            expected += zip(
                segment,
                np.linalg.solve(
                    np.eye(len(segment)) + 1600 * second_diff.T @ second_diff, segment
                ),
            )
    result_df = trends.fit_hp_trends(make_series_points_df(spark, {"A": values}, 1900))
    assert_same_rows(result_df.select("value", "trend"), expected)
    assert (
        result_df.where("year = 1900 AND quarter = 2").first().value == segments[0][1]
    )


def test_year_index_matches_dummy_variable_least_squares(spark):
    rng = np.random.default_rng(8)
    series_years = [
        (s, y)
        for s in range(30)
        for y in range(s // 4, s // 4 + 4)
        if rng.random() < 0.9
    ]
    log_values = rng.normal(size=len(series_years))
    design = np.zeros((len(series_years), 30 + 11))
    for row, (series, year) in enumerate(series_years):
        design[row, [series, 30 + year]] = 1
    year_effects = np.linalg.lstsq(design, log_values)[0][30:]

    rows = [
        (f"S{s}", "Q01", 2012 + y, float(np.exp(log_value)))
        for (s, y), log_value in zip(series_years, log_values)
    ]
    rows += [("island", "Q01", year, 1.0) for year in (201, 9999)]
    rows += [("S0", "Q02", 2012, value) for value in (0.0, -1.0, NAN)]
    observations_df = observations(spark, rows)
    counts = design[:, 30:].sum(axis=0)
    assert_same_rows(
        year_index.fit_common_year_index(observations_df),
        [
            (2012 + y, int(counts[y]), 100 * np.exp(year_effects[y] - year_effects[5]))
            for y in range(11)
        ],
    )
    assert year_index.fit_common_year_index(observations_df, base_year=1900).isEmpty()


def test_outlier_years_do_not_affect_index_of_other_years(spark):
    rows = [
        ("A", "Q01", 2017, 2.0),
        ("A", "Q01", 2018, 3.0),
        ("wide", "Q01", 2017, 1.0),
    ]
    rows += [("wide", "Q01", year, 5.0) for year in range(10_000, 20_000)]
    for year in range(20_000, 21_000):
        rows += [(f"S{year}", "Q01", 2018, 3.0), (f"S{year}", "Q01", year, 10.0)]
    rows += [(f"island{year}", "Q01", year, 1.0) for year in range(30_000, 40_000)]
    result_df = year_index.fit_common_year_index(observations(spark, rows)).select(
        "year", "year_index"
    )
    assert_same_rows(
        result_df,
        [
            (2017, 100.0),
            (2018, 150.0),
            *((year, 500.0) for year in range(10_000, 21_000)),
        ],
    )


def test_year_index_limits_values_collected_to_driver_per_year(spark, monkeypatch):
    rows = [("short", "Q01", year, float(year)) for year in range(2000, 2100)]
    for i in range(10):
        rows += [
            (f"wide{i}", "Q01", year, float(year))
            for year in (*range(2000, 2290), 3000 + i)
        ]
    observations_df = observations(spark, rows)
    collected_sizes = []
    original_collect = type(observations_df).collect
    original_to_arrow = type(observations_df).toArrow

    def spy_collect(self):
        collected_rows = original_collect(self)
        collected_sizes.append(
            sum(np.size(value) for row in collected_rows for value in row)
        )
        return collected_rows

    def spy_to_arrow(self):
        arrow_table = original_to_arrow(self)
        collected_sizes.append(arrow_table.num_rows * arrow_table.num_columns)
        return arrow_table

    monkeypatch.setattr(type(observations_df), "collect", spy_collect)
    monkeypatch.setattr(type(observations_df), "toArrow", spy_to_arrow)
    result_df = year_index.fit_common_year_index(observations_df)
    years = {row[2] for row in rows}
    assert max(collected_sizes) <= 3 * len(years)
    assert_same_rows(
        result_df.select("year", "year_index"),
        [(year, 100 * year / 2017) for year in years],
    )


def test_annual_alignment_matches_constrained_least_squares_per_segment(spark):
    rng = np.random.default_rng(3)
    rows, expected, first_year = [], [], 1900
    for n_years in (1, 2, 3, 70):
        period_values = 100 + rng.normal(size=(n_years, 5))
        rows += [
            ("A", f"Q0{q + 1}", first_year + y, float(value))
            for (y, q), value in np.ndenumerate(period_values)
        ]
        rows += make_quarterly_rows("A", first_year + n_years, [1, 2, 3, 4])
        diff_matrix = np.diff(np.eye(4 * n_years), axis=0)
        mean_matrix = np.kron(np.eye(n_years), np.full(4, 0.25))
        values = period_values[:, :4].ravel()
        kkt_matrix = np.block(
            [
                [diff_matrix.T @ diff_matrix, mean_matrix.T],
                [mean_matrix, np.zeros((n_years, n_years))],
            ]
        )
        aligned = (
            values
            + np.linalg.solve(
                kkt_matrix, [*0 * values, *period_values[:, 4] - mean_matrix @ values]
            )[: len(values)]
        )
        expected += [
            ("A", first_year + i // 4, i % 4 + 1, *pair)
            for i, pair in enumerate(zip(values, aligned))
        ]
        first_year += n_years + 1
    assert_same_rows(align_to_annual(observations(spark, rows)), expected)


def compute_recall(shapes_df, neighbors_df):
    """Return recall@5 against the exact nearest neighbors, asserting that each reported correlation is correct."""
    shape_by_id = {row.series_id: np.array(row.shape) for row in shapes_df.collect()}
    index_by_id = {series_id: index for index, series_id in enumerate(shape_by_id)}
    exact_corr = np.corrcoef(list(shape_by_id.values()))
    np.fill_diagonal(exact_corr, -np.inf)
    fifth_best = np.sort(exact_corr, axis=1)[:, -5]
    pairs_pdf = neighbors_df.toPandas()
    assert not pairs_pdf.duplicated(["series_id", "neighbor_id"]).any()
    assert pairs_pdf.series_id.value_counts().max() <= 5
    rows = pairs_pdf.series_id.map(index_by_id)
    columns = pairs_pdf.neighbor_id.map(index_by_id)
    np.testing.assert_allclose(
        pairs_pdf.correlation, exact_corr[rows, columns], rtol=0, atol=1e-9
    )
    return np.sum(exact_corr[rows, columns] >= fifth_best[rows] - 1e-9) / (
        5 * len(shape_by_id)
    )


def test_neighbor_recall_on_noise_with_many_duplicate_shapes(spark):
    rng = np.random.default_rng(9)
    values_by_series = {f"noise{n}": rng.normal(size=24) for n in range(1200)}
    values_by_series |= {
        f"copy{n}": (n + 1) * values_by_series["noise0"] + n for n in range(600)
    }
    values_by_series |= {"flat": [0.1] * 24, "gap": [None, *range(23)]}
    shapes_df = shapes.extract_recent_shapes(
        make_series_points_df(spark, values_by_series, 2019)
    )
    assert shapes_df.count() == 1800
    assert (
        compute_recall(
            shapes_df, neighbors.find_nearest_neighbors(shapes_df, block_rows=40)
        )
        > 0.93
    )


def test_neighbor_recall_with_many_regions_and_cells(spark):
    values_by_series = dict(
        enumerate(np.random.default_rng(4).normal(size=(4000, 24)).cumsum(axis=1))
    )
    shapes_df = shapes.extract_recent_shapes(
        make_series_points_df(
            spark, {f"S{n}": v for n, v in values_by_series.items()}, 2019
        )
    )
    neighbors_df = neighbors.find_nearest_neighbors(
        shapes_df, cell_rows=8, calibration_shapes=100
    )
    assert compute_recall(shapes_df, neighbors_df) > 0.95


def test_neighbor_recall_on_sample_data(spark, data_root):
    shapes_df = shapes.extract_recent_shapes(
        read_points(spark, str(data_root / "sf0.01"))
    )
    assert (
        compute_recall(
            shapes_df, models.similar_series(spark, str(data_root / "sf0.01"))
        )
        > 0.95
    )


@pytest.mark.parametrize("n_series", [1, 3])
def test_small_input_yields_all_neighbor_pairs_and_singleton_clusters(spark, n_series):
    values_by_series = {f"S{n}": np.arange(24) ** (n + 1) for n in range(n_series)}
    shapes_df = shapes.extract_recent_shapes(
        make_series_points_df(spark, values_by_series, 2019)
    )
    assert neighbors.find_nearest_neighbors(shapes_df).count() == n_series * (
        n_series - 1
    )
    assert_same_rows(
        shapes.cluster_shapes(shapes_df).select("distance"), [(0.0,)] * n_series
    )


def test_clusters_on_sample_data_are_compact_and_converged(spark, data_root):
    shapes_df = shapes.extract_recent_shapes(
        read_points(spark, str(data_root / "sf0.01"))
    )
    clusters_pdf = (
        shapes.cluster_shapes(shapes_df).join(shapes_df, "series_id").toPandas()
    )
    matrix = np.stack(clusters_pdf["shape"])
    centroids = np.stack(
        [matrix[clusters_pdf.cluster == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clusters_pdf.distance,
        distances[clusters_pdf.index, clusters_pdf.cluster],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == clusters_pdf.cluster) > 0.97
    assert np.sum(clusters_pdf.distance**2) < 0.6 * np.sum(
        (matrix - matrix.mean(axis=0)) ** 2
    )


def test_forecasts_beat_seasonal_naive_baseline_on_holdout_data(spark, data_root):
    forecasts_pdf = (
        models.forecast_series(spark, str(data_root / "sf0.01")).dropna().toPandas()
    )
    abs_errors = (
        forecasts_pdf[["forecast", "baseline"]].sub(forecasts_pdf.actual, axis=0).abs()
    )
    total_errors = abs_errors.groupby(forecasts_pdf.series_id).sum()
    assert len(total_errors) > 50
    assert np.mean(total_errors.forecast < total_errors.baseline) > 0.65


def test_holdout_year_does_not_leak_into_forecasts(spark):
    training_values = [t + 5 * (t % 4 == 0) for t in range(40)]
    edge_cases = {
        "flat": [7] * 40,
        "gap": [*range(38), None, 1],
        "huge": [1e308, -1e308] * 20,
    }

    def collect_forecasts(holdout_values):
        values_by_series = {"A": training_values + holdout_values, **edge_cases}
        return forecast.forecast_year(
            make_series_points_df(spark, values_by_series, 2014)
        ).collect()

    without_holdout = collect_forecasts([])
    with_holdout = collect_forecasts([1e9] * 8)
    assert_same_rows(
        [row[:-1] for row in without_holdout], [row[:-1] for row in with_holdout]
    )
    by_series = {
        name: sorted(row for row in with_holdout if row.series_id == name)
        for name in ("A", *edge_cases)
    }
    assert [row.forecast for row in by_series["A"]] == pytest.approx(
        [45, 41, 42, 43], abs=0.5
    )
    assert [row.baseline for row in by_series["A"]] == training_values[-4:]
    assert [row[2:] for row in by_series["flat"]] == [(7, 7, None)] * 4
    assert [row.forecast for row in by_series["huge"]] == [-1e308] * 4
    assert not by_series["gap"]


def test_revision_scores_have_high_auc_and_are_calibrated_on_latest_snapshots(
    spark, data_root
):
    scores_pdf = models.predict_revisions(spark, str(data_root / "sf0.01")).toPandas()
    n_revised = scores_pdf.revised.sum()
    concordant_pairs = (
        scores_pdf.score.rank()[scores_pdf.revised].sum()
        - n_revised * (n_revised + 1) / 2
    )
    assert concordant_pairs / (n_revised * (len(scores_pdf) - n_revised)) > 0.85
    assert scores_pdf.score.between(0, 1).all()
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.revised.mean(), rel=0.5)


def test_latest_snapshot_does_not_leak_into_revision_scores(spark):
    def collect_scores(latest_lines):
        files = {
            key("f", day): [f"NEW 2025 Q01 {day} P", "OLD 1990 Q01 1"]
            for day in (1, 2, 3)
        }
        lines_df = make_df(
            spark,
            make_line_rows(files | {key("f", 4): latest_lines}),
            schemas.FILE_LINES,
        )
        predictions = revision_risk.predict_revisions(
            build_cell_history(lines_df)
        ).collect()
        return {row.series_id: (row.score, row.revised) for row in predictions}

    unchanged = collect_scores(["NEW 2025 Q01 3", "OLD 1990 Q01 1"])
    revised = collect_scores(["OLD 1990 Q01 9 R"])
    assert unchanged["NEW"][0] > unchanged["OLD"][0]
    assert revised == {"OLD": (unchanged["OLD"][0], True)}


def test_detects_injected_breaks_and_ignores_spikes_and_cycles(spark):
    rng = np.random.default_rng(10)
    t = np.arange(120)

    def make_seasonal_noise():
        return rng.normal(0, 0.3, 120) + np.tile([3, -1, 2, -4], 30)

    values_by_series = {
        "rebased": (100 + t + make_seasonal_noise()) * np.where(t < 61, 1, 0.5)
        + 900 * (t == 9),
        "turns": np.where(t < 40, t, 80 - t) + make_seasonal_noise(),
        "spike": 100 + make_seasonal_noise() + 500 * np.isin(t, [20, 50, 51]),
        "cycle": 100 + t + 8 * np.sin(t / 2.3) + make_seasonal_noise(),
        "steady": 0.1 * t - 3,
        "flat": np.ones(120),
    }
    break_rows = (
        breaks.detect_breaks(make_series_points_df(spark, values_by_series, 1990))
        .orderBy(F.col("kind"))
        .collect()
    )
    level_break, trend_break = break_rows
    assert level_break[:4] == ("rebased", 2005, 2, "level")
    assert level_break.after / level_break.before == pytest.approx(0.5, abs=0.03)
    assert (trend_break.series_id, trend_break.kind) == ("turns", "trend")
    assert trend_break.year + (trend_break.quarter - 1) / 4 == pytest.approx(
        2000.25, abs=0.5
    )
    assert (trend_break.before, trend_break.after) == pytest.approx((4, -4), abs=0.7)
