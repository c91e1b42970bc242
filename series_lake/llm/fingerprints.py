"""Similarity digests of texts, built from the byte windows whose entropy is rarest in the corpus."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import spread
from series_lake.llm.batches import batch_udf, struct_array, task_text
from series_lake.llm.improbable_features import (
    ENTROPY_LEVELS,
    digest_likeness,
    compute_digests,
    entropy_histogram,
)
from series_lake.llm.rows import with_struct_fields

# Padding and separator lines fall below this entropy level. They may be rare, but are not distinctive.
_WEAK_ENTROPY_THRESHOLD = 400


@dataclass(frozen=True)
class RarityModel:
    """Feature selection parameters. Fingerprints are comparable only if built with the same model.

    ``precedence`` ranks the entropy levels, rarest first. In every run of ``window`` consecutive
    windows of ``window`` bytes, the rarest scores one point. Windows with at least
    ``min_popularity`` points are selected as features.
    """

    window: int
    min_popularity: int
    precedence: tuple[int, ...]


def fit_rarity_model(
    docs: DataFrame,
    window: int = 32,
    min_popularity: int = 8,
    *,
    text_column: str = "text",
) -> RarityModel:
    """Rank entropy levels by ascending frequency across all byte windows in the corpus.

    Ties go to the higher entropy, so an empty DataFrame ranks by entropy alone. Null texts have
    no windows. Only the 1,001 aggregated counts are collected to the driver.
    """
    if not 2 <= window <= 256 or not 1 <= min_popularity <= window:
        raise ValueError(
            "A window has 2 to 256 bytes, and can gain from 1 to that many points"
        )

    def count_entropy_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histogram = entropy_histogram(batch["text"], window)
            yield pa.record_batch(
                {"level": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
            )

    counts = spread(docs.select(task_text(text_column).alias("text"))).mapInArrow(
        count_entropy_levels, "level long, count long"
    )
    totals = dict(counts.groupBy("level").sum("count").collect())
    ranked_levels = sorted(
        range(ENTROPY_LEVELS),
        key=lambda level: (
            level < _WEAK_ENTROPY_THRESHOLD,
            totals.get(level, 0),
            -level,
        ),
    )
    return RarityModel(
        window, min_popularity, tuple(np.argsort(ranked_levels).tolist())
    )


def fingerprint_texts(
    docs: DataFrame,
    rarity: RarityModel,
    *,
    text_column: str = "text",
    versus: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a binary ``fingerprint`` column: a sequence of 256-byte Bloom filters, about 7% of the text size.

    ``versus`` maps labels to additional text columns, such as earlier revisions. Each adds
    ``<label>_fingerprint`` and ``near_<label>``, its :func:`fingerprint_similarity` to ``text_column``.

    A fingerprint depends only on the text, so IDs and duplicates have no effect and no shuffle is
    needed. A null or empty text has an empty fingerprint. Long texts get more filters and are
    processed in segments. The new columns replace input columns of the same names; others pass
    through. Empty input returns an empty DataFrame.
    """
    versus = versus or {}
    labels = list(versus)
    fields = [
        "fingerprint binary",
        *(f"`{label}_fingerprint` binary, `near_{label}` double" for label in labels),
    ]
    fingerprint_udf = batch_udf(
        lambda: partial(_fingerprint_batch, rarity, labels), ", ".join(fields)
    )
    return with_struct_fields(
        spread(docs), fingerprint_udf(*map(task_text, (text_column, *versus.values())))
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the normalised bit overlap of two fingerprints, from 0 to 1. This approximates the fraction
    of the shorter text contained in the longer one.

    The score is symmetric. Identical fingerprints score 1, even if empty; null is treated as empty.
    """
    similarity_udf = batch_udf(lambda: _similarity_batch, "double")
    return similarity_udf(F.coalesce(first, F.lit(b"")), F.coalesce(second, F.lit(b"")))


def _fingerprint_batch(
    rarity: RarityModel, labels: list[str], *columns: pa.Array
) -> pa.Array:
    encoded = pa.concat_arrays(columns).dictionary_encode()
    digests = compute_digests(
        encoded.dictionary,
        rarity.window,
        rarity.min_popularity,
        np.array(rarity.precedence),
    )
    primary, *others = (
        digests.take(codes)
        for codes in encoded.indices.to_numpy().reshape(len(columns), -1)
    )
    fields = {"fingerprint": primary}
    for label, other in zip(labels, others):
        fields |= {
            f"{label}_fingerprint": other,
            f"near_{label}": _similarity_batch(primary, other),
        }
    return struct_array(**fields)


def _similarity_batch(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(
        map(digest_likeness, first.to_pylist(), second.to_pylist()), pa.float64()
    )
