"""Shared test data and helpers for the corpus tests. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lake.llm.queries import DOCUMENTS_SCHEMA
from tests.support import make_df

_SYLLABLES = "an ba co de er fi go hu in ja ko le mi no or pa qui re st tu um ve wa xe yo zu".split()
# Names that the operators use for their own intermediate columns.
_CONFLICTING_COLUMNS = "key _key _KEY_ id _finding _result row size number group position start hashes a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate a text of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return make_df(
        spark, [document(*row[:4]) for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, prose(5, 90), None, None),
        (None, prose(6, 80)),
        (None, prose(7, 70)),
        (None, None, None, None),
        (8, prose(8, 100)),
        (8, prose(8, 100)),
        (9, prose(9, 60)),
        (9, prose(10, 65), "fr", "books"),
        (-(2**63), "naïve İstanbul\u00a0ΣΑΣ 漢字 😀\u2003x\x00y\x1cz " * 20),
        (2**63 - 1, prose(11, 60_000)),
        (12, "x" * 300_000),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' intermediate columns, plus a non-comparable map column."""
    extra_columns = {name: F.lit(name) for name in _CONFLICTING_COLUMNS}
    return docs.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def assert_conflicting_columns_preserved(
    rows: Iterable, replaced: Sequence[str] = ()
) -> None:
    for row in rows:
        assert all(
            row[name] == name for name in _CONFLICTING_COLUMNS if name not in replaced
        )
        assert row["tags"] == {"k": 1}


def load_sample_documents(data_dir: Path) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
