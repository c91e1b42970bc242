"""Schemas of the stored tables, as DDL strings."""

FEEDS = "feed string, kind string, url string, population_feed string"
HTTP_RESPONSES = (
    "url string, run_date date, attempt int, requested_at timestamp_ntz, elapsed_ms int, "
    "status int, error_text string, body binary"
)
LANDING_OBJECTS = (
    "object_key string, size_bytes bigint, etag string, last_modified timestamp_ntz"
)
FILE_LINES = "object_key string, line_no bigint, line string"
FILE_CONTENTS = "object_key string, content string"
MANIFEST_LOG = "seq bigint, source_path string, status string, notes string, env string, updated_at string"
OBSERVATIONS = "series_id string, period string, year int, value double"
YEARLY_POPULATION = "year int, population bigint"
SERIES_CATALOG = (
    "series_id string, feed string, sector string, measure string, title string, "
    "replaced_by string"
)

FEED_OBSERVATIONS = f"feed string, {OBSERVATIONS}"
FEED_POPULATION = f"feed string, {YEARLY_POPULATION}"

# Tables in a data directory, each stored as <name>.parquet.
DATASETS = {
    "feeds": FEEDS,
    "http_responses": HTTP_RESPONSES,
    "landing_objects": LANDING_OBJECTS,
    "series_lines": FILE_LINES,
    "population_docs": FILE_CONTENTS,
    "manifest_log": MANIFEST_LOG,
    "observations": OBSERVATIONS,
    "yearly_population": YEARLY_POPULATION,
    "series_catalog": SERIES_CATALOG,
    "report_files": FILE_CONTENTS,
}
