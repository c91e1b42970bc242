"""Parse population documents, whose structure and field types vary by feed and over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import (
    prepare_lookup,
    materialize,
    spread,
    with_columns_no_pushdown,
)
from series_lake.functions import json_text
from series_lake.functions.keys import POPULATION_FILE, extract_feed
from series_lake.functions.numbers import to_integer
from series_lake.functions.text import decode_utf8
from series_lake.operators.snapshots import select_latest_files, select_snapshot_files

# JSON field names that population APIs use for the record array and each record's year and population.
ENVELOPE_FIELD = "data"
YEAR_FIELD = "Year"
POPULATION_FIELD = "Population"


def normalize_json(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``document``: the same JSON value on one line, or null if it is invalid."""
    text = F.col("text")
    document = F.when(json_text.is_valid_json(text), json_text.to_single_line(text))
    decoded = responses.withColumn("text", decode_utf8(F.col("body")))
    return with_columns_no_pushdown(decoded, document=document).drop("body", "text")


def explode_records(documents: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per record, with null ``fields`` unless the record is an object.

    Records are the elements of the envelope's array or of a top-level array. An object without an
    envelope is a single record. All other documents, including invalid ones, produce no rows.
    """
    root, envelope = F.col("root"), F.col("envelope")
    parsed = _with_root(documents).withColumn(
        "envelope", _extract_envelope(json_text.members(root))
    )
    records = (
        F.when(envelope.isNotNull(), json_text.elements(envelope["value"]))
        .when(root.startswith("{"), F.array(root))
        .otherwise(json_text.elements(root))
    )
    passthrough_cols = documents.drop("content").columns
    return parsed.select(*passthrough_cols, F.explode(records).alias("record")).select(
        *passthrough_cols, json_text.members(F.col("record")).alias("fields")
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with each record's ``year`` and ``population``, null where unparseable."""
    return _with_year_and_population(explode_records(documents))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines files into one ``object_key, line_no, year, population`` row per record.

    An array line yields one item per element, a blank line is skipped, and any other line is a
    single item, even if malformed. If any item in a file has an envelope, the file's records are
    the elements of its envelopes. Otherwise, each item is a record.
    """
    root, envelope = F.col("root"), F.col("envelope")
    non_blank_lines = lines.filter(F.col("line").rlike(r"[^ \t]")).withColumnRenamed(
        "line", "content"
    )
    item = F.explode(F.coalesce(json_text.elements(root), F.array(root))).alias("item")
    items = _with_root(non_blank_lines).select("object_key", "line_no", item)
    items = materialize(
        items.withColumn(
            "envelope", _extract_envelope(json_text.members(F.col("item")))
        )
    )

    files_with_envelope = (
        items.filter(envelope.isNotNull())
        .select("object_key", F.lit(True).alias("wrapped"))
        .distinct()
    )
    records = F.when(F.col("wrapped"), json_text.elements(envelope["value"])).otherwise(
        F.array("item")
    )
    exploded = items.join(
        prepare_lookup(files_with_envelope), "object_key", "left"
    ).withColumn("record", F.explode(records))
    return _with_year_and_population(
        exploded.select(
            "object_key", "line_no", json_text.members(F.col("record")).alias("fields")
        )
    )


def parse_latest_population(documents: DataFrame) -> DataFrame:
    """Parse each feed's latest document into ``feed, year, population`` records."""
    latest_documents = documents.join(
        select_latest_files(documents, POPULATION_FILE), "object_key", "left_semi"
    )
    return parse_documents(
        latest_documents.select(
            extract_feed(F.col("object_key")).alias("feed"), "content"
        )
    )


def parse_population_history(documents: DataFrame) -> DataFrame:
    """``feed, ingest_date, year, population`` for each record of every snapshot."""
    return parse_documents(
        spread(_select_population_documents(documents), "feed", "ingest_date")
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Compute the record count and first and last ingest dates per feed, field and JSON type."""
    records = explode_records(_select_population_documents(documents)).withColumn(
        "names", F.col("fields.key")
    )
    deduplicated_fields = F.filter(
        "fields", lambda field, i: F.array_position("names", field["key"]) == i + 1
    )
    return (
        records.select("feed", "ingest_date", F.inline(deduplicated_fields))
        .groupBy(
            "feed",
            json_text.strip_marker(F.col("key")).alias("field"),
            json_text.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
        )
    )


def _with_root(documents: DataFrame) -> DataFrame:
    """Add ``root``: ``content`` with markers added, or null if it is not valid JSON."""
    content = F.col("content")
    validated = with_columns_no_pushdown(
        documents, valid=F.when(json_text.is_valid_json(content), content)
    )
    return with_columns_no_pushdown(
        validated, root=json_text.add_markers(F.col("valid"))
    ).drop("valid")


def _extract_envelope(members: Column) -> Column:
    return json_text.find_member(members, ENVELOPE_FIELD)


def _with_year_and_population(records: DataFrame) -> DataFrame:
    year_text, population_text = (
        json_text.strip_marker(
            json_text.find_member("fields", field_name, ignore_case=True)["value"]
        )
        for field_name in (YEAR_FIELD, POPULATION_FIELD)
    )
    return with_columns_no_pushdown(
        records.withColumns({"year_text": year_text, "size_text": population_text}),
        year=to_integer(F.col("year_text")),
        population=to_integer(F.col("size_text"), "bigint"),
    ).drop("fields", "year_text", "size_text")


def _select_population_documents(documents: DataFrame) -> DataFrame:
    return select_snapshot_files(documents, POPULATION_FILE).select(
        "feed", "ingest_date", "content"
    )
