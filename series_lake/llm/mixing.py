"""Mix sources according to target weights, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table, spread
from series_lake.llm.expressions import first_words, word_count
from series_lake.llm.rows import KeyedRows
from series_lake.operators.numbering import assign_row_numbers


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for how many words to sample from each source.

    ``weights`` maps sources to weights; unlisted sources have weight 0. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The total budget is
    ``total_share`` times the corpus word count, split by weight. Each source is capped at
    ``max_epochs`` times its own word count, and any excess is redistributed to the other sources.
    ``seed`` determines which documents are sampled for a partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    mixture: MixtureConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document.

    A source's budget is its target rounded to whole words. The budget is met exactly: first with
    full epochs, then with documents in hash order, the last of which may be truncated.

    Returns one row per input row with the id, the source, ``size`` (document word count),
    ``source_size``, ``target`` (the source's target) and ``taken`` (words sampled, including
    repeats). Other columns are ignored.

    A null or empty text has size 0 and contributes no words. A null source is treated like any other
    source. Rows with null or duplicate ids, and exact duplicate rows, each count as a document. The
    result does not depend on row order or partitioning. Empty input returns an empty DataFrame.
    """
    plan = _allocate_words(
        KeyedRows(docs, id_column), mixture, id_column, text_column, source_column
    )
    aliased_columns = F.col("id").alias(id_column), F.col("source").alias(source_column)
    return plan.select(*aliased_columns, "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build the mixed corpus described by :func:`plan_mix`.

    A row appears once for each ``epoch`` (0-based) that samples words from it, so rows without words
    are dropped. At most one text per source is truncated, after the word that exhausts the budget.
    ``epoch`` overwrites an input column of the same name; other columns pass through.
    """
    keyed_rows = KeyedRows(docs, id_column)
    plan = _allocate_words(
        keyed_rows, mixture, id_column, text_column, source_column
    ).filter("taken > 0")
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) DIV size").cast("int"))
    samples = plan.select("key", "size", "taken", F.explode(epochs).alias("epoch"))

    def build_sample_columns(sample: Column) -> Column:
        text = F.col(text_column)
        remaining_words = sample["taken"] - sample["epoch"] * sample["size"]
        sampled_text = F.when(
            remaining_words < sample["size"], first_words(text, remaining_words)
        ).otherwise(text)
        return F.struct(sampled_text.alias(text_column), sample["epoch"].alias("epoch"))

    return keyed_rows.pick(samples, build_sample_columns)


def _allocate_words(
    keyed_rows: KeyedRows,
    mixture: MixtureConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    docs = spread(
        keyed_rows.select(
            id=F.col(id_column), source=F.col(source_column), text=F.col(text_column)
        )
    )
    doc_sizes = materialize_as_table(
        docs.select(
            "key",
            "id",
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
        ),
        "sizes",
    )
    targets = materialize_as_table(
        _compute_source_targets(doc_sizes, mixture), "targets"
    )
    cumulative_df = _with_cumulative_words(
        _join_null_safe(doc_sizes, targets, "source"), mixture.seed
    )

    size = F.col("size")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        size, F.greatest(budget % epoch_size - F.col("before"), F.lit(0))
    )
    return cumulative_df.withColumn(
        "taken", F.call_function("div", budget, epoch_size) * size + partial_epoch_words
    )


def _compute_source_targets(doc_sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``source, n_docs, source_size, target`` without collecting the sources to the driver."""
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = materialize_as_table(_with_weights(totals, mixture.weights), "sources")
    weight = F.col("weight")
    max_words = F.col("source_size") * float(mixture.max_epochs)

    # Water-filling: the level is words per unit of weight. Each iteration caps another source or is the last.
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        remaining_budget = F.sum("source_size") * mixture.total_share
        remaining_budget -= (
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
            * mixture.max_epochs
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, max_words)
            ).drop("weight")
        level = next_level


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("source")
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for name, weight in weights.items()
            if name is not None
            for item in (name, float(weight))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), source
        )
        null_source_weight = F.when(source.isNull(), float(weights.get(None, 0)))
        return sources.withColumn(
            "weight", F.coalesce(mapped_weight, null_source_weight, F.lit(0.0))
        )
    order = source.asc_nulls_last()
    ranked = assign_row_numbers(sources.repartitionByRange(order), F.lit("all"), order)
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.select(
        "row.*",
        weight_array[(F.col("number") % len(weights)).cast("int")].alias("weight"),
    )


def _with_cumulative_words(df: DataFrame, seed: int) -> DataFrame:
    """Add ``before``: the total word count of documents in the same source with a smaller random key.

    The keys of a source with n documents are split into sqrt(n) equal ranges. Running sums are computed
    within each range and across range totals, so no window partition holds much more than sqrt(n) rows.
    """
    random_key = F.xxhash64(F.lit(seed), "key")
    quantile = random_key / 2.0**64 + 0.5
    bucketed = materialize_as_table(
        df.withColumns(
            {"draw": random_key, "range": F.floor(quantile * F.sqrt("n_docs"))}
        ),
        "ranges",
    )

    def sum_preceding(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_totals = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    range_starts = range_totals.select(
        "source",
        "range",
        sum_preceding(Window.partitionBy("source").orderBy("range")).alias("start"),
    )
    offset_in_range = sum_preceding(
        Window.partitionBy("source", "range").orderBy("draw", "key")
    )
    return _join_null_safe(bucketed, range_starts, "source", "range").withColumn(
        "before", F.col("start") + offset_in_range
    )


def _join_null_safe(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    right_aliases = {key: f"right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )
