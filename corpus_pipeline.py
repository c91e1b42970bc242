"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the
next stage's ``docs``, so executor loss recomputes at most part of one stage. All but the last stage
return the ``documents`` schema with ``n_chars`` recomputed; other input columns are dropped.
Every stage accepts nulls in any column, duplicate rows and empty input, as documented by its operator.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.execution import new_scratch_path
from series_lake.llm.batches import small_batches
from series_lake.llm.line_dedup import remove_repeated_lines
from series_lake.llm.mixing import mix_sources
from series_lake.llm.packing import pack_chunks
from series_lake.llm.quality import drop_low_quality
from series_lake.llm.queries import (
    NEAR_DUPLICATE_CONFIG,
    SEQUENCE_LENGTH,
    TRAINING_MIXTURE,
    quality_rules,
    read_documents,
    build_training_chunks,
)
from series_lake.llm.simhash import drop_near_duplicates
from series_lake.llm.stages import load_or_compute_stage
from series_lake.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    with small_batches(spark):
        return _to_document_schema(
            drop_low_quality(_to_document_schema(docs), quality_rules())
        )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, keeping the first, and drop documents left blank as a result."""
    deduped_df = remove_repeated_lines(_to_document_schema(docs), window=3)
    return _to_document_schema(
        deduped_df.filter((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    with small_batches(spark):
        return _to_document_schema(
            drop_near_duplicates(_to_document_schema(docs), NEAR_DUPLICATE_CONFIG)
        )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. A document sampled in two epochs yields two rows."""
    return _to_document_schema(mix_sources(_to_document_schema(docs), TRAINING_MIXTURE))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into training sequences."""
    with small_batches(spark):
        return pack_chunks(build_training_chunks(docs), SEQUENCE_LENGTH).withColumn(
            "ids_crc32", F.crc32("token_ids")
        )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    *_, packed_df = build_corpus(
        spark, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return packed_df


def build_corpus(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's output under ``out_dir`` and return the outputs keyed by stage name.

    Rerunning with the same ``out_dir`` resumes after the last completed stage, so use a new
    directory when the input or configuration changes.
    """
    docs = read_documents(spark, data_dir)
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_compute_stage(
            spark, f"{out_dir}/{name}", partial(stage, spark, docs, data_dir)
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="where the stages are stored; a stopped run resumes from there"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, df in build_corpus(spark, args.data_dir, args.out_dir).items():
        print(f"{name}: {df.count()} rows")


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


if __name__ == "__main__":
    main()
