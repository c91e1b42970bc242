"""Regex rules for finding text spans. Offsets are in code points and end-exclusive."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class SpanRule:
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` that satisfy ``accepts``.

    ``trigger`` is a prefilter for Arrow's linear-time regex engine and must match every text that
    contains a match. Only texts that pass the prefilter are scanned in Python.
    """

    kind: str
    pattern: str
    trigger: str
    accepts: Callable[[re.Match], object] = bool

    def matches(self, text: str) -> Iterator[re.Match]:
        return filter(self.accepts, re.finditer(self.pattern, text, re.ASCII))


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over ``(row_index, text)`` for each text that contains a match for ``pattern``."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def find_rule_spans(
    texts: pa.Array, rules: Sequence[SpanRule]
) -> list[list[tuple[str, int, int]]]:
    """Return the ``(kind, start, end)`` spans of each text, ordered by rule and then by start."""
    spans = [[] for _ in range(len(texts))]
    for rule in rules:
        for row_index, text in iter_matching_texts(texts, rule.trigger):
            spans[row_index] += [
                (rule.kind, *match.span()) for match in rule.matches(text)
            ]
    return spans
