"""Predefined corpus jobs over the ``documents`` and ``pages`` tables in a data directory.

Each job applies one operator with its production parameters and returns one compact row per
document, page or chunk. Long values are replaced with digests so that runs are easy to compare.
"""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.llm.expressions import normalize_whitespace
from series_lake.llm.html_extraction import extract_main_text
from series_lake.llm.line_dedup import remove_repeated_lines
from series_lake.llm.mixing import MixtureConfig, plan_mix
from series_lake.llm.packing import tokenize_and_chunk, pack_chunks
from series_lake.llm.personal_data import SEED_RULES, find_personal_data
from series_lake.llm.quality import QualityRules, assess_quality
from series_lake.llm.secret_scan import BASE_RULES, scan_secrets
from series_lake.llm.simhash import SimHashConfig, group_near_duplicates
from series_lake.llm.spans import SpanRule
from series_lake.llm.substring_dedup import remove_repeated_substrings
from series_lake.llm.tokens import resolve_vocabulary_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
QUALITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
TRAINING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 1024

# DuckDB reference queries that independently verify two jobs. They expect a ``documents`` view with unique ids.
LINE_DEDUP_SQL = (files(__package__) / "sql/line_dedup.sql").read_text(encoding="utf-8")
SUBSTRING_DEDUP_SQL = (files(__package__) / "sql/substring_dedup.sql").read_text(
    encoding="utf-8"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def quality_rules(tokenizer_dir: str | None = None) -> QualityRules:
    """Return the production quality rules, using the vocabularies in ``tokenizer_dir``."""
    return QualityRules(
        [resolve_vocabulary_path(name, tokenizer_dir) for name in QUALITY_VOCABULARIES]
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into chunks that each fit in a training sequence."""
    return tokenize_and_chunk(
        docs,
        resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that already appeared earlier in the corpus from each document."""
    deduplicated_df = remove_repeated_lines(read_documents(spark, data_dir), window=3)
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_removed_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the path of its container element."""
    pages = extract_main_text(
        spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *_build_span_report_columns("secrets", BASE_RULES)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of PII in each document without exposing the values."""
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id", *_build_span_report_columns("spans", SEED_RULES)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks_df = build_training_chunks(read_documents(spark, data_dir))
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_LENGTH,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_substrings(
        read_documents(spark, data_dir), window=35
    )
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and token metrics, and whether it passes the quality rules."""
    assessed_df = assess_quality(read_documents(spark, data_dir), quality_rules())
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metric_columns = (
        "script",
        "chars_per_token",
        "byte_fallback_share",
        "token_entropy",
    )
    failure_reasons = F.array_join("out_of_band", ",").alias("out_of_band")
    return assessed_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *metric_columns,
        failure_reasons,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mixture samples from each document."""
    plan = plan_mix(read_documents(spark, data_dir), TRAINING_MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def _build_span_report_columns(column: str, rules: Sequence[SpanRule]) -> list[Column]:
    """Build a count column per rule, a digest of those rules' spans, and a list of all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(column, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    counts = [
        F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
        for rule in rules
    ]
    digest = F.sha2(format_spans(filter_by_kind(*(rule.kind for rule in rules))), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(column).alias("spans")]
