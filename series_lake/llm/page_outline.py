"""Parse a web page into text blocks and scored containers, with boilerplate removed."""

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

from series_lake.llm.element_roles import (
    ADVERT_WORDS,
    ARTICLE,
    ASIDE,
    CODE,
    HEADING,
    HEADLINE,
    HIDDEN,
    LINK,
    MAIN,
    STORY,
    WRAPPER_WORDS,
    classify_element,
)
from series_lake.llm.html_tree import CONTAINER_TAGS, Element, parse_html

_MAX_PATH_DEPTH = 5
_PARENT_SCORE_SHARE = 0.8
_ARTICLE_BONUS = 1.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.9
_MENU_TAGS = frozenset("div ol p table ul".split())
_MENU_SEPARATORS = " \t\r\n\xa0|/>·•›»–—-"


@dataclass(frozen=True)
class Container:
    """A candidate element for the article body, with its generalised path, score and block range."""

    path: str
    score: float
    blocks: slice


@dataclass(frozen=True)
class Outline:
    """A page's non-boilerplate text blocks in document order, and its containers, innermost first."""

    blocks: list[str]
    headlines: list[int]
    containers: list[Container]

    @classmethod
    def of(cls, html: str) -> "Outline":
        """Parse a page. Each block is weighted by its non-link text length, decayed per enclosing container."""
        page = _PageClassifier(html)
        blocks = []
        headlines = []
        block_starts = []
        weights = [0.0] * len(page.elements)
        for _, run_indices in groupby(
            page.shown_runs(), lambda run_index: page.runs[run_index].block
        ):
            run_indices = list(run_indices)
            runs = [page.runs[run_index] for run_index in run_indices]
            if text := " ".join("".join(run.text for run in runs).split()):
                link_chars = sum(
                    len(run.text.strip())
                    for run in runs
                    if page.traits[run.element] & LINK
                )
                if page.traits[runs[0].element] & HEADLINE and link_chars < len(text):
                    headlines.append(len(blocks))
                blocks.append(text)
                block_starts.append(run_indices[0])
                weights[runs[0].element] += max(len(text) - link_chars, 0) + 1
        return cls(blocks, headlines, _score_containers(page, block_starts, weights))

    def text(self, path: str) -> str:
        """Return the text of the containers at ``path``, prepending the nearest prior headline if they have none."""
        selected, max_stop = [], 0
        for start, stop in sorted(
            (c.blocks.start, c.blocks.stop) for c in self.containers if c.path == path
        ):
            selected += range(max(start, max_stop), stop)
            max_stop = max(max_stop, stop)
        if selected and set(self.headlines).isdisjoint(selected):
            selected = [index for index in self.headlines if index < selected[0]][
                -1:
            ] + selected
        return "\n\n".join(self.blocks[index] for index in selected)


class _PageClassifier:
    """Classifies elements as content or boilerplate. Elements are referenced by index.

    The body and each element that looks like boilerplate start a *zone*. Initially only the body's
    zone is open, meaning it counts as content. A zone found to be a wrapper around the article is
    also opened, starting from the text run where the article begins.
    """

    def __init__(self, html: str):
        self.elements, self.runs = parse_html(html)
        self.roles = [
            classify_element(element.tag, element.attributes)
            for element in self.elements
        ]
        self.traits = [0] * len(self.elements)
        for index, element in enumerate(self.elements):
            self.traits[index] = self.traits[element.parent] | self.roles[index].traits
        self._titles = [
            index
            for index, role in enumerate(self.roles)
            if role.traits & HEADING and self._is_title(index)
        ]
        self._headlines = [
            index for index in self._titles if self.elements[index].tag == "h1"
        ]

        self._zones = [0] * len(self.elements)
        self._opens_at = {0: 0}
        self._may_wrap = {0}
        self._find_zones()
        self._open_declared_content()
        self._open_titled_wrapper()
        self.shown = [
            zone in self._opens_at and not traits & HIDDEN
            for zone, traits in zip(self._zones, self.traits)
        ]
        self._hide_link_lists()

    def shown_runs(self) -> list[int]:
        """Return the indices of the text runs classified as content."""
        return [
            run_index
            for run_index, (element_index, _, _) in enumerate(self.runs)
            if self.shown[element_index]
            and run_index >= self._opens_at[self._zones[element_index]]
        ]

    def _is_title(self, index: int) -> bool:
        tag = self.elements[index].tag
        traits = self.traits[index]
        return not traits & (HIDDEN | ASIDE) and (
            tag == "h1" or tag == "h2" and bool(traits & STORY)
        )

    def _find_zones(self) -> None:
        """Assign each element to a zone. A nested article after the outer one's first paragraph is a comment or teaser."""
        after_paragraph = False
        for index, (element, role) in enumerate(zip(self.elements, self.roles)):
            in_article = bool(self.traits[element.parent] & ARTICLE)
            after_paragraph = in_article and (after_paragraph or element.tag == "p")
            is_reply = (
                after_paragraph and element.tag == "article" and not role.named_story
            )
            parent_zone = self._zones[element.parent]
            self._zones[index] = (
                index
                if is_reply or role.marks and self._looks_like_furniture(index)
                else parent_zone
            )
            if (
                role.marks
                and role.marks <= WRAPPER_WORDS
                and parent_zone in self._may_wrap
            ):
                self._may_wrap.add(index)

    def _looks_like_furniture(self, index: int) -> bool:
        """Return whether an element's boilerplate markers apply in context. An article's own header is content."""
        element = self.elements[index]
        role = self.roles[index]
        if self.traits[index] & CODE:
            return False
        if self._is_mid_sentence(element):
            return not role.marks.isdisjoint(ADVERT_WORDS)
        if role.marks != {"header"}:
            return True
        contains_headline = any(
            element.start <= self.elements[last].start < element.stop
            for last in self._headlines[-1:]
        )
        is_story_header = (
            contains_headline and self.roles[element.parent].traits & STORY
        )
        return not (
            is_story_header
            or role.traits & (STORY | HEADING)
            or self.traits[index] & ARTICLE
        )

    def _is_mid_sentence(self, element: Element) -> bool:
        if not 0 < element.start < element.stop:
            return False
        previous_run, first_run = self.runs[element.start - 1 : element.start + 1]
        continues_parent_text = (
            previous_run.block == first_run.block
            and previous_run.element == element.parent
        )
        return (
            continues_parent_text
            and previous_run.text.rstrip(" \t\r\n,;(")[-1:].isalnum()
        )

    def _open_declared_content(self) -> None:
        """Open the zones enclosing the main element and the article that contains the first headline."""
        for index, role in enumerate(self.roles):
            if role.traits & MAIN:
                self._open(index, self.elements[index].start)
        for index in self._headlines:
            if self._zones[index] in self._opens_at:
                return
            if self.traits[index] & ARTICLE:
                while self.traits[self.elements[index].parent] & ARTICLE:
                    index = self.elements[index].parent
                self._open(self.elements[index].parent, self.elements[index].start)
                return

    def _open_titled_wrapper(self) -> None:
        """Open the zone with the most likely title if it has more body text than all open zones combined."""
        titles = [
            index
            for index in self._titles
            if self._zones[index] in self._may_wrap
            or self._zones[index] in self._opens_at
        ]
        if all(self._zones[index] in self._opens_at for index in titles):
            return
        chars_by_zone = Counter()
        for index, _, text in self.runs:
            if not self.traits[index] & (HIDDEN | LINK | HEADING):
                chars_by_zone[self._zones[index]] += len(text.strip())

        def score_title(title_index: int) -> tuple:
            zone = self._zones[title_index]
            return (
                chars_by_zone[zone] > 0,
                self.traits[title_index] & STORY,
                zone in self._opens_at,
                chars_by_zone[zone],
            )

        best_title = max(titles, key=score_title)
        if chars_by_zone[self._zones[best_title]] > sum(
            chars_by_zone[zone] for zone in self._opens_at
        ):
            self._open(best_title, self.elements[best_title].start)

    def _open(self, index: int, first_run: int) -> None:
        """Open an element's zone and its enclosing zones, starting at ``first_run``."""
        while (zone := self._zones[index]) not in self._opens_at:
            self._opens_at[zone] = first_run
            index = self.elements[zone].parent

    def _hide_link_lists(self) -> None:
        """Hide menus, even unmarked ones: elements with several links and a high link density, ignoring separators."""
        link_counts = [
            int(shown and role.traits & LINK > 0)
            for shown, role in zip(self.shown, self.roles)
        ]
        if sum(link_counts) < _MENU_LINKS:
            return
        total_chars = [0] * len(link_counts)
        link_chars = [0] * len(link_counts)
        for index, _, text in map(self.runs.__getitem__, self.shown_runs()):
            n_chars = len(text.strip(_MENU_SEPARATORS))
            total_chars[index] += n_chars
            link_chars[index] += n_chars if self.traits[index] & LINK else 0
        for index in range(len(link_counts) - 1, 0, -1):
            element = self.elements[index]
            if (
                element.tag in _MENU_TAGS
                and link_counts[index] >= _MENU_LINKS
                and link_chars[index] >= _MENU_LINK_SHARE * total_chars[index]
            ):
                self.shown[index] = False
            else:
                for counts in (link_counts, total_chars, link_chars):
                    counts[element.parent] += counts[index]
        for index, element in enumerate(self.elements):
            self.shown[index] &= self.shown[element.parent]


def _score_containers(
    page: _PageClassifier, block_starts: list[int], weights: list[float]
) -> list[Container]:
    """Score the containers, given each block's first run index and each element's own text weight."""
    paths = [("body",)] * len(page.elements)
    for index, element in enumerate(page.elements):
        parent_path = paths[element.parent]
        paths[index] = (
            (*parent_path[1 - _MAX_PATH_DEPTH :], page.roles[index].step)
            if element.tag in CONTAINER_TAGS
            else parent_path
        )

    containers = []
    for index in reversed(range(len(paths))):
        element = page.elements[index]
        weight = weights[index]
        if page.shown[index] and (element.tag in CONTAINER_TAGS or index == 0):
            bonus = (
                _ARTICLE_BONUS
                ** (page.roles[index].traits & (STORY | ARTICLE)).bit_count()
            )
            blocks = slice(
                bisect_left(block_starts, element.start),
                bisect_left(block_starts, element.stop),
            )
            containers.append(Container(">".join(paths[index]), weight * bonus, blocks))
            weight *= _PARENT_SCORE_SHARE
        weights[element.parent] += weight
    return sorted(containers, key=lambda container: container.blocks.stop)
