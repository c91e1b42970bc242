"""Filter out texts whose tokenization by public tokenizers is an outlier for their language and script."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table, spread
from series_lake.llm.batches import batch_udf, struct_array, task_text
from series_lake.llm.rows import KeyedRows
from series_lake.llm.text_measures import (
    compute_token_metrics,
    detect_dominant_scripts,
    compute_surface_counts,
)
from series_lake.llm.tokens import Vocabulary

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens double, "
    "chars_per_token double, byte_fallback_share double, token_entropy double, signature long, script string"
)
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class MetricBounds:
    """The accepted range of a quality metric.

    Values outside the absolute limits ``lowest`` and ``highest`` always fail. Any other value passes
    if it lies between ``below * median`` and ``above * median + margin``, using the median of the
    document's peer group, or within the deviation tolerance around that median.
    """

    lowest: float
    highest: float
    below: float
    above: float
    margin: float = 0.0

    def around(self, median: Column) -> tuple[Column, Column]:
        """Return the lower and upper ratio bounds relative to ``median``."""
        return median * self.below, median * self.above + self.margin


# Low-quality text tends to have short tokens, high byte fallback or low entropy, so those bounds are tight.
DEFAULT_METRIC_BOUNDS = {
    "chars_per_token": MetricBounds(lowest=0.25, highest=10, below=0.78, above=2),
    "byte_fallback_share": MetricBounds(
        lowest=0, highest=1, below=0, above=1.5, margin=0.1
    ),
    "token_entropy": MetricBounds(lowest=2, highest=float("inf"), below=0.85, above=3),
}


@dataclass(frozen=True)
class QualityRules:
    """Tokenizer vocabulary paths and thresholds for quality filtering.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated word trigrams. A metric's deviation
    tolerance is ``deviations`` standard deviations, estimated from the quartile closer to the
    median so that outliers on one side cannot widen the bounds.

    A document's peer group is the first of these with at least ``min_peers`` members: same language
    and script, same script, or same declared language in any script. If none is large enough, only
    the absolute limits apply. A text with no letters has no language: it is excluded from all peer
    groups and fails the ``script`` check.
    """

    vocabularies: Sequence[str]
    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Mapping[str, MetricBounds] = field(
        default_factory=DEFAULT_METRIC_BOUNDS.copy
    )
    deviations: float = 3.0
    min_peers: int = 20


def assess_quality(
    docs: DataFrame,
    rules: QualityRules,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Compute quality metrics for each text and check them against bounds fitted to the corpus.

    Returns one row per input row with the id; ``language`` and ``script``; the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; the token metrics
    ``n_tokens``, ``chars_per_token``, ``byte_fallback_share`` and ``token_entropy``;
    ``base_failed``; ``out_of_band``, the names of the failing metrics; and ``kept``.

    A null or empty text has zero counts and null metrics, and fails the length check. A null
    language is treated as a separate language within its script and reported as an empty string.
    Ids may be null or duplicated. Duplicate texts get the same result but count once when fitting,
    so they cannot skew the bounds. Bounds are inclusive. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("key"),
        *_build_input_columns(text_column, language_column).values(),
    )
    return _apply_quality_rules(
        texts.toDF("key", "text", "language"), rules
    ).withColumnRenamed("key", id_column)


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their original columns."""
    keyed_rows = KeyedRows(docs, id_column)
    assessed_df = _apply_quality_rules(
        keyed_rows.select(**_build_input_columns(text_column, language_column)), rules
    )
    return keyed_rows.without(
        materialize_as_table(
            assessed_df.filter("NOT kept").select("key").distinct(), "rejected"
        )
    )


def _build_input_columns(text_column: str, language_column: str) -> dict[str, Column]:
    return {
        "text": task_text(text_column),
        "language": F.coalesce(F.col(language_column).cast("string"), F.lit("")),
    }


def _apply_quality_rules(texts: DataFrame, rules: QualityRules) -> DataFrame:
    paths = tuple(rules.vocabularies)
    metrics_udf = batch_udf(
        lambda: partial(
            _compute_metrics, vocabularies=[Vocabulary.load(path) for path in paths]
        ),
        _METRICS_SCHEMA,
    )
    metrics_df = spread(texts).select(
        "key", "language", metrics_udf("text").alias("measures")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    metrics_df = metrics_df.select("key", "language", "measures.*").withColumn(
        "base_failed", base_failed
    )
    metrics_df = materialize_as_table(metrics_df, "measures")

    peer_stats_df = materialize_as_table(
        _compute_peer_quartiles(metrics_df, rules), "quartiles"
    )
    script_language_stats_df = peer_stats_df.dropna(
        subset=["script", "language"]
    ).withColumnRenamed("quartiles", "of_both")
    script_stats_df = peer_stats_df.filter("language IS NULL").select(
        "script", F.col("quartiles").alias("of_script")
    )
    declared_language_df = peer_stats_df.filter("script IS NULL AND language != ''")
    language_stats_df = declared_language_df.select(
        "language", F.col("quartiles").alias("of_language")
    )
    joined_df = (
        metrics_df.join(script_language_stats_df, ["script", "language"], "left")
        .join(script_stats_df, "script", "left")
        .join(language_stats_df, "language", "left")
    )
    quartiles = F.coalesce("of_both", "of_script", "of_language")
    violations = [
        F.when(_is_out_of_bounds(name, quartiles[name], rules), name)
        for name in rules.bands
    ]
    violations.append(
        F.when((F.col("script") == "NONE") & (F.col("n_words") > 0), "script")
    )
    flagged_df = joined_df.select(
        *metrics_df.columns, F.array_compact(F.array(*violations)).alias("out_of_band")
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_band") == 0)
    ).drop("signature")


def _compute_metrics(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> pa.Array:
    return struct_array(
        **compute_surface_counts(texts),
        **compute_token_metrics(texts, vocabularies),
        script=detect_dominant_scripts(texts),
    )


def _compute_peer_quartiles(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each metric's quartiles per (script, language), per script and per language.

    In the single-column groups, the other column is null. Outliers skew a quartile long before they
    skew the median, so the medians are computed first and the quartiles use only the peers within
    all ratio bounds. Values are rounded first, so exact quartiles need only one count per rounded value.
    """
    deduplicated_df = (
        metrics_df.filter("NOT base_failed AND script != 'NONE'")
        .groupBy("script", "language", "signature")
        .agg(*(F.round(F.max(name), 2).alias(name) for name in rules.bands))
    )
    group_key = F.struct("script", "language")
    null_string = F.lit(None).cast("string")
    grouping_sets = F.array(
        group_key,
        group_key.withField("language", null_string),
        group_key.withField("script", null_string),
    )
    peers_df = materialize_as_table(deduplicated_df.drop("signature"), "peers").select(
        F.explode(grouping_sets).alias("group"), *rules.bands
    )

    medians = F.struct(*(F.median(name).alias(name) for name in rules.bands))
    medians_df = peers_df.groupBy("group").agg(
        F.count("*").alias("n_peers"), medians.alias("medians")
    )
    medians_df = materialize_as_table(
        medians_df.filter(F.col("n_peers") >= rules.min_peers), "medians"
    )
    is_inlier = F.lit(True)
    for name, bounds in rules.bands.items():
        is_inlier &= F.col(name).between(*bounds.around(F.col("medians")[name]))

    def compute_quartiles(name: str) -> Column:
        median_fallback = F.array_repeat(F.first("medians")[name], 3)
        return F.coalesce(
            F.percentile(F.when(is_inlier, F.col(name)), [0.25, 0.5, 0.75]),
            median_fallback,
        ).alias(name)

    quartiles = F.struct(*map(compute_quartiles, rules.bands)).alias("quartiles")
    return (
        peers_df.join(medians_df, "group")
        .groupBy("group")
        .agg(quartiles)
        .select("group.*", "quartiles")
    )


def _is_out_of_bounds(metric: str, quartiles: Column, rules: QualityRules) -> Column:
    value = F.col(metric)
    bounds = rules.bands[metric]
    median = quartiles[1]
    tolerance = (
        rules.deviations
        * 2
        * F.least(median - quartiles[0], quartiles[2] - median)
        / _IQR_PER_STDDEV
    )
    low, high = bounds.around(median)
    low = F.least(low, median - tolerance)
    high = F.greatest(high, median + tolerance)
    return ~value.between(
        F.greatest(low, F.lit(bounds.lowest)), F.least(high, F.lit(bounds.highest))
    )
