"""Extract the main text of web pages using container paths selected by per-host voting."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lake.execution import materialize_as_table, broadcast_if_small, spread
from series_lake.llm.batches import batch_udf, struct_array, task_text
from series_lake.llm.page_outline import Outline
from series_lake.llm.rows import unique_column_name, with_struct_fields

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame,
    min_share: float = 0.1,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main ``text`` and the ``path`` of the containers it was extracted from.

    Every page votes for its highest-scoring container (see :func:`select_host_paths`). A second pass
    uses the host's top-ranked selected path that contains text on that page. A short article is
    therefore preferred to a long adjacent discussion if most of the host's pages vote for its path.
    If the selected paths are present but empty, the text is empty. A page with none of them falls
    back to its own highest-scoring container.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts, styles and hidden
    elements are excluded. Character references are decoded, whitespace within a block is collapsed
    to one space, and blocks are separated by a blank line.

    A null or empty page yields an empty text. A page whose URL is null or has no host uses only its
    own scores. Duplicate rows each vote and each get a result. The two columns replace input columns
    of the same names; others pass through. Empty input returns an empty DataFrame.
    """
    host_paths = select_host_paths(
        pages, min_share, url_column=url_column, html_column=html_column
    )
    host_column = unique_column_name(pages, "host")
    paths_column = unique_column_name(pages, "paths")
    host_paths = broadcast_if_small(
        materialize_as_table(
            host_paths.toDF(host_column, paths_column), "winning-paths"
        )
    )
    pages_with_paths = (
        spread(pages)
        .withColumn(host_column, _extract_host(url_column))
        .join(host_paths, host_column, "left")
    )
    extract_udf = batch_udf(lambda: _extract_text_batch, "text string, path string")
    return with_struct_fields(
        pages_with_paths, extract_udf(task_text(html_column), paths_column)
    ).drop(host_column, paths_column)


def select_host_paths(
    pages: DataFrame,
    min_share: float = 0.1,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``host, paths``: the paths with at least ``min_share`` of a host's votes, most votes first.

    A path consists of the tags and classes of a container and its ancestors, with numbers in names
    replaced by wildcards. Ties are broken by path in ascending order. Votes are partially aggregated
    before the shuffle, and each host has at most ``1 / min_share`` selected paths.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share of votes must be above 0 and at most 1")
    best_path_udf = batch_udf(lambda: _best_path_batch, "string")
    page_votes = spread(
        pages.select(
            _extract_host(url_column).alias("host"),
            task_text(html_column).alias("html"),
        )
    )
    page_votes = page_votes.filter("host != ''").select(
        "host", best_path_udf("html").alias("path")
    )
    vote_counts = materialize_as_table(
        page_votes.filter("path IS NOT NULL").groupBy("host", "path").count(), "votes"
    )
    host_totals = materialize_as_table(
        vote_counts.groupBy("host").agg(F.sum("count").alias("total")), "turnout"
    )
    selected_paths = vote_counts.join(host_totals, "host").filter(
        F.col("count") >= min_share * F.col("total")
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
    return selected_paths.groupBy("host").agg(ranked["path"].alias("paths"))


def _extract_host(url_column: str) -> Column:
    return F.lower(F.regexp_extract(task_text(url_column), _HOST_PATTERN, 1))


def _best_path_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_choose_path(Outline.of(html), ()) for html in pages.to_pylist()], pa.string()
    )


def _extract_text_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    texts, paths = [], []
    for html, host_paths in zip(pages.to_pylist(), winners.to_pylist()):
        outline = Outline.of(html)
        paths.append(_choose_path(outline, host_paths or ()))
        texts.append(outline.text(paths[-1]))
    return struct_array(
        text=pa.array(texts, pa.string()), path=pa.array(paths, pa.string())
    )


def _choose_path(outline: Outline, winners: Sequence[str]) -> str | None:
    scores = Counter()
    for container in outline.containers:
        scores[container.path] = max(scores[container.path], container.score)
    if matching_paths := [path for path in winners if path in scores]:
        return next(filter(scores.get, matching_paths), matching_paths[0])
    return max(+scores, key=scores.get, default=None)
