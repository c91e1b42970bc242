"""Detect personal data (PII) by bootstrapping context patterns from validated seed matches."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lake.execution import prepare_lookup, materialize_as_table, spread
from series_lake.llm.batches import batch_udf, task_text
from series_lake.llm.spans import SpanRule, find_rule_spans, iter_matching_texts


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The first two regexes skip a non-matching run of characters in one step, keeping the scan linear in its length.
SEED_RULES = (
    SpanRule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?",
        "@[A-Za-z0-9-]",
        lambda m: m[1],
    ),
    SpanRule(
        "ip",
        r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        _is_ipv4_address,
    ),
    SpanRule(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]([ -]?[0-9]){15}", _is_card_number
    ),
    SpanRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)

# Candidate identifiers: groups of digits, or a token containing a digit, "@" or "_".
_CANDIDATE_PATTERN = re.compile(
    r"""
    (?<![\w@.+/-]) (?:
        [+(]{0,2} \d{1,6} (?:(?:\)\ ?|\ \(|[\ .-]) \d{2,8}){2,6} (?![\w@]|[.-]\w)
      | (?=(?:[^\W\d_]|[.+/-])*+ [\d@_]) [+@]? \w++ (?:[@.:+/-]{1,2} \w++)*+
    )
    """,
    re.VERBOSE,
)
_CANDIDATE_TRIGGER = r"[\p{Nd}@_]"
_MIN_CANDIDATE_LENGTH = 6
_CONTEXT_WORD_PATTERN = re.compile(r"\w+")
_CONTEXT_CHARS = 60
_MENTION_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("instance", pa.int64()),
        ("patterns", pa.list_(pa.string())),
    ]
)
_MENTIONS_SCHEMA = "array<struct<kind: string, start: long, end: long, instance: long, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds that determine when a context pattern is trusted.

    A pattern's confidence is the mean score of the distinct identifiers it matches, counting only
    scores of its dominant kind and smoothed with one extra zero score. It must reach ``min_confidence``
    with at least ``min_support`` known identifiers. Seeds score 1. Any other identifier scores ``decay``
    times the confidence of its best trusted pattern, which limits semantic drift from the seeds.
    Scoring iterates until no identifier is added and no score increases, or for at most ``max_passes``.
    It always converges, because scores only increase, in fixed-size steps, and never exceed 1.

    Common phrases like ``of the <name>`` co-occur with seeds by chance in any large corpus. A pattern
    is therefore used only if its match count is at least ``min_selectivity`` times the expected
    co-occurrence count of its two words, estimated from their corpus frequencies.
    """

    min_confidence: float = 0.6
    min_support: int = 5
    min_selectivity: float = 0.02
    decay: float = 0.9
    max_passes: int | None = None

    def __post_init__(self):
        if self.max_passes is not None and self.max_passes < 1:
            raise ValueError("Patterns must be scored at least once")
        if self.decay > 1:
            raise ValueError("A decay above 1 would let scores rise for ever")


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return each row's id and ``spans``: ``(kind, start, end, confidence)``, with offsets in code points.

    Seeds are the matches of ``SEED_RULES``: ``email``, ``ip``, ``card`` and ``phone``. Their context
    words become patterns, such as ``reach me <number>``. Patterns and identifiers form a corpus-wide
    bipartite graph and are scored iteratively (see :class:`BootstrapConfig`). An identifier that
    matches no rule is reported where a trusted pattern matches it, as ``email_like``, ``phone_like``
    and so on. Spans are ordered by kind, seeds first, and then by start.

    A null or empty text has no spans. Ids may be null or duplicated. Each identifier counts once per
    pattern, so duplicate rows get identical spans and add no evidence. Ties go to the kind that
    sorts last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    extract_mentions_udf = batch_udf(lambda: _extract_mentions, _MENTIONS_SCHEMA)
    texts = spread(
        docs.select(F.col(id_column).alias("id"), task_text(text_column).alias("text"))
    )
    mentions_df = texts.select("id", extract_mentions_udf("text").alias("mentions"))
    mentions_df = materialize_as_table(
        mentions_df.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    contexts = mentions_df.select("row", F.inline("mentions")).withColumn(
        "pattern", F.explode("patterns")
    )

    selective_contexts = contexts.join(
        _find_unselective_patterns(contexts, texts, config), "pattern", "left_anti"
    )
    patterns = learn_trusted_patterns(
        selective_contexts.select("pattern", "instance", "kind"), config
    )
    span = F.struct(
        F.concat("best.kind", F.lit("_like")).alias("kind"),
        "start",
        "end",
        "best.confidence",
    )
    discovered = (
        contexts.filter("kind IS NULL")
        .drop("kind")
        .join(patterns, "pattern")
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("discovered"))
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: seed.dropFields("instance", "patterns").withField(
            "confidence", F.lit(1.0)
        ),
    )
    spans = F.concat(seed_spans, F.coalesce("discovered", F.array()))
    return mentions_df.join(discovered, "row", "left").select(
        F.col("id").alias(id_column), spans.alias("spans")
    )


def learn_trusted_patterns(contexts: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Learn ``pattern, kind, confidence`` from ``pattern, instance, kind`` rows, where only seeds have a kind.

    Every step is either an aggregation with a map-side combine or a join of materialized tables, so
    adaptive query execution can split partitions skewed by hot patterns and identifiers.
    """
    edges = materialize_as_table(
        contexts.select("pattern", "instance").distinct(), "edges"
    )
    seeds = (
        contexts.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(F.max("kind").alias("kind"))
    )
    instances = materialize_as_table(seeds.withColumn("score", F.lit(1.0)), "instances")
    patterns = materialize_as_table(
        _score_patterns(edges, instances, config), "patterns"
    )
    for _ in count() if config.max_passes is None else range(config.max_passes - 1):
        previous = instances
        instances = materialize_as_table(
            _score_instances(edges, patterns, instances, config), "instances"
        )
        # Seeds never change. Compare scores too: a higher score alone can push another pattern over the threshold.
        if (
            instances.filter("score < 1")
            .exceptAll(previous.filter("score < 1"))
            .isEmpty()
        ):
            break
        patterns = materialize_as_table(
            _score_patterns(edges, instances, config), "patterns"
        )
    return patterns


def _find_unselective_patterns(
    contexts: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the patterns below ``min_selectivity``. The empty string represents both any word and the placeholder."""
    pattern_counts = (
        contexts.groupBy("pattern")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= config.min_support)
    )
    pattern_words = pattern_counts.withColumn(
        "word", F.explode(F.split(F.regexp_replace("pattern", "<.*>", ""), " "))
    )
    pattern_words = materialize_as_table(pattern_words, "pattern-words")

    is_wildcard = F.col("word") == ""
    tokenized = texts.select(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), 0).alias(
            "words"
        )
    )
    word_counts = (
        tokenized.select(
            F.size("words").alias("n_words"), F.array_append("words", "").alias("words")
        )
        .select("n_words", F.explode_outer("words").alias("word"))
        .groupBy("word")
        .agg(F.sum(F.when(is_wildcard, F.col("n_words")).otherwise(1)).alias("count"))
        .join(
            prepare_lookup(pattern_words.select("word").distinct()), "word", "left_semi"
        )
    )
    factor = F.when(is_wildcard, 1 / F.greatest("count", F.lit(1))).otherwise(
        F.col("count")
    )
    by_pattern = pattern_words.join(
        materialize_as_table(word_counts, "word-counts"), "word"
    ).groupBy("pattern", "uses")
    unselective = by_pattern.agg(F.product(factor).alias("expected"))
    unselective = unselective.filter(
        F.col("uses") < config.min_selectivity * F.col("expected")
    )
    return materialize_as_table(unselective.select("pattern"), "everyday-patterns")


def _score_patterns(
    edges: DataFrame, instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    by_kind = edges.join(instances, "instance", "left").groupBy("pattern", "kind")
    kind_scores = by_kind.agg(
        F.sum("score").alias("score"), F.count("*").alias("support")
    )
    pattern_scores = kind_scores.groupBy("pattern").agg(
        F.max(F.struct("score", "kind", "support")).alias("main"),
        F.sum("support").alias("n_instances"),
    )
    confidence = F.col("main.score") / (F.col("n_instances") + 1)
    is_trusted = (confidence >= config.min_confidence) & (
        F.col("main.support") >= config.min_support
    )
    return pattern_scores.filter(is_trusted).select(
        "pattern", "main.kind", confidence.alias("confidence")
    )


def _score_instances(
    edges: DataFrame, patterns: DataFrame, instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    # Quantize to multiples of 2**-16, which sum exactly, so summation order cannot affect which patterns are trusted.
    score = F.floor(F.col("confidence") * config.decay * 2**16) / 2**16
    candidate_scores = edges.join(patterns, "pattern").select(
        "instance", "kind", score.alias("score")
    )
    best_scores = (
        instances.unionByName(candidate_scores)
        .groupBy("instance")
        .agg(F.max(F.struct("score", "kind")).alias("best"))
    )
    return best_scores.select("instance", "best.kind", "best.score")


def _extract_mentions(texts: pa.Array) -> pa.Array:
    """Extract the seeds and other candidates from each text. Every seed contains a digit or an "@"."""
    mentions = find_rule_spans(texts, SEED_RULES)
    for row, text in iter_matching_texts(texts, _CANDIDATE_TRIGGER):
        spans = [*mentions[row], *_find_non_seed_candidates(text, mentions[row])]
        mentions[row] = [
            (*span, *_extract_mention_features(text, *span[1:])) for span in spans
        ]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def _find_non_seed_candidates(
    text: str, seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[None, int, int]]:
    seed_ranges = sorted(span[1:] for span in seeds)
    running_max_end = list(accumulate((end for _, end in seed_ranges), max, initial=0))
    for start, end in map(re.Match.span, _CANDIDATE_PATTERN.finditer(text)):
        if (
            end - start >= _MIN_CANDIDATE_LENGTH
            and running_max_end[bisect_left(seed_ranges, (end,))] <= start
        ):
            yield None, start, end


def _extract_mention_features(text: str, start: int, end: int) -> tuple[int, list[str]]:
    """Return the identifier's hash and patterns: trigrams of two same-line words and a placeholder for its type."""
    identifier = text[start:end].lower()
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    right_context = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    placeholder = "<name>" if any(map(str.isalpha, identifier)) else "<number>"
    words = [
        *_CONTEXT_WORD_PATTERN.findall(left_context.lower())[-2:],
        placeholder,
        *_CONTEXT_WORD_PATTERN.findall(right_context.lower())[:2],
    ]
    patterns = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    return xxhash.xxh3_64_intdigest(identifier.encode()) - 2**63, patterns
