"""Ingest a daily snapshot of each population API into the landing store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize
from series_lake.functions.keys import POPULATION_FILE, build_landing_key
from series_lake.operators.population_documents import normalize_json
from series_lake.plans.ingest import RunDates, feed_runs, land
from series_lake.plans.lake import Lake
from series_lake.sources.object_paths import is_storable
from series_lake.sources.web import FetchPolicy, Web

PRODUCER = "api_snapshot"
JSON_CONTENT_TYPE = "application/json"
API_POLICY = FetchPolicy(timeout_s=30, retries=3)


def snapshot_apis(
    feeds: DataFrame,
    run_dates: RunDates,
    lake: Lake,
    web: Web,
    policy: FetchPolicy = API_POLICY,
) -> DataFrame:
    """Fetch, validate, land and record every API feed; return one status row per feed and run date.

    Only valid JSON is written, as a single line, so an error page never becomes a feed's latest snapshot.
    A feed whose key is not a valid path gets status ``unstorable_key`` without affecting other feeds.
    Rerunning a date overwrites its documents and manifest rows.
    """
    return land_api_responses(
        fetch_api_responses(feeds, run_dates, lake, web, policy), lake
    )


def fetch_api_responses(
    feeds: DataFrame,
    run_dates: RunDates,
    lake: Lake,
    web: Web,
    policy: FetchPolicy = API_POLICY,
) -> DataFrame:
    """Fetch and validate API responses; return status rows and documents without landing them."""
    responses = normalize_json(web.fetch(feed_runs(feeds, "api", run_dates), policy))
    object_key = build_landing_key("feed", "run_date", F.lit(POPULATION_FILE))
    is_valid = F.col("document").isNotNull()
    should_land = is_valid & is_storable(object_key)
    status = F.when(should_land, "ok").when(is_valid, "unstorable_key")
    status = status.when(F.col("ok"), "invalid_json").otherwise("fetch_failed")
    return materialize(
        responses.select(
            "feed",
            "run_date",
            status.alias("status"),
            F.lit(lake.env).alias("env"),
            F.when(should_land, object_key).alias("object_key"),
            F.when(should_land, F.col("document")).alias("document"),
        )
    )


def land_api_responses(responses: DataFrame, lake: Lake) -> DataFrame:
    """Land and record the ``ok`` documents from :func:`fetch_api_responses`; return the input unchanged."""
    objects = responses.filter("status = 'ok'").select(
        "object_key", F.col("document").cast("binary").alias("body")
    )
    land(objects, lake, PRODUCER, content_type=JSON_CONTENT_TYPE)
    return responses
