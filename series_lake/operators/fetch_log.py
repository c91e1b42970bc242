"""Reliability metrics for source hosts, computed from the log of fetch attempts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lake.functions.urls import host_of
from series_lake.operators.redelivery import deduplicate_by_keys
from series_lake.sources.web import HTTP_OK, FetchPolicy

_HOST_DAY_KEYS = ["host", "run_date"]


def compute_fetch_reliability(
    responses: DataFrame, retries: int = FetchPolicy.retries
) -> DataFrame:
    """Compute request, failure, lost URL and recovered URL counts and exact p95 latency per host and day."""
    attempt = F.col("attempt")
    is_success = F.col("ok")
    attempts = _deduplicate_attempts(responses, "elapsed_ms")
    url_stats = attempts.groupBy(*_HOST_DAY_KEYS, "url").agg(
        F.count("*").alias("n_requests"),
        F.count_if(~is_success).alias("n_failed"),
        F.min(F.when(is_success & attempt.between(1, retries + 1), attempt)).alias(
            "succeeded_at"
        ),
    )
    return (
        url_stats.unionByName(
            _compute_tail_latencies(attempts, 95), allowMissingColumns=True
        )
        .groupBy(*_HOST_DAY_KEYS)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_failed").alias("n_failed"),
            F.count("url").alias("n_urls"),
            (F.count("url") - F.count("succeeded_at")).alias("n_lost"),
            F.count_if(F.col("succeeded_at") > 1).alias("n_recovered"),
            F.min("elapsed_ms").alias("p95_elapsed_ms"),
        )
    )


def compute_failure_windows(
    responses: DataFrame,
    window_duration: str = "10 minutes",
    min_failed: int = 3,
    min_percent: int = 20,
) -> DataFrame:
    """Count requests and failures per host and tumbling window, setting ``alert`` when both thresholds are met."""
    counts = (
        _deduplicate_attempts(responses, "requested_at")
        .groupBy("host", F.window("requested_at", window_duration))
        .agg(
            F.count("*").alias("n_requests"), F.count_if(~F.col("ok")).alias("n_failed")
        )
    )
    n_requests = F.col("n_requests")
    n_failed = F.col("n_failed")
    alert = (n_failed >= min_failed) & (n_failed * 100 >= n_requests * min_percent)
    window_start = F.col("window.start").alias("window_start")
    return counts.select(
        "host", window_start, n_requests, n_failed, alert.alias("alert")
    )


def _deduplicate_attempts(responses: DataFrame, extra_col: str) -> DataFrame:
    is_success = F.col("status").eqNullSafe(HTTP_OK).alias("ok")
    attempts = responses.select("url", "run_date", "attempt", is_success, extra_col)
    return deduplicate_by_keys(attempts, *attempts.columns).withColumn(
        "host", host_of(F.col("url"))
    )


def _compute_tail_latencies(attempts: DataFrame, percentile: int) -> DataFrame:
    """Return the distinct latencies at or above ``percentile`` per host and day.

    The cumulative count runs over a histogram of whole milliseconds, so the window size is bounded
    by the request timeout regardless of a host's request volume.
    """
    histogram = attempts.groupBy(*_HOST_DAY_KEYS, "elapsed_ms").agg(
        F.count("elapsed_ms").alias("n")
    )
    host_day_window = Window.partitionBy(*_HOST_DAY_KEYS)
    scaled_cumulative_count = (
        F.sum("n").over(host_day_window.orderBy("elapsed_ms")) * 100
    )
    flagged = histogram.withColumn(
        "slow", scaled_cumulative_count >= F.sum("n").over(host_day_window) * percentile
    )
    return flagged.filter("slow").select(*_HOST_DAY_KEYS, "elapsed_ms")
