"""Classify the role of an HTML element from its tag and attributes."""

import re
from functools import lru_cache
from typing import NamedTuple

from series_lake.llm.html_tree import HEADING_TAGS, NON_TEXT_TAGS

# Trait bit flags, inherited by all descendants of an element.
HIDDEN, LINK, CODE, HEADING, HEADLINE, ARTICLE, MAIN, STORY, ASIDE = (
    1 << bit for bit in range(9)
)
_TAG_FLAGS = {
    **dict.fromkeys(NON_TEXT_TAGS, HIDDEN),
    **dict.fromkeys(HEADING_TAGS, HEADING),
    "h1": HEADING | HEADLINE,
    "article": ARTICLE | STORY,
    "main": MAIN | STORY,
    "aside": ASIDE,
    "footer": ASIDE,
    "code": CODE,
    "pre": CODE,
}

# Keywords in classes, IDs and roles that indicate boilerplate. Sites also use the advert and layout
# keywords on article wrappers, but rarely the other ones.
ADVERT_WORDS = frozenset(
    "ad adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
WRAPPER_WORDS = ADVERT_WORDS | frozenset(
    "form search share sharing sidebar social widget".split()
)
_OTHER_BOILERPLATE_WORDS = frozenset(
    "alert alertdialog banner breadcrumb comment complementary consent contentinfo cookie copyright dialog "
    "disqus footer gdpr header logo masthead menu modal nav navigation newsletter notice pager pagination "
    "popup related replies reply respond signup subscribe toolbar".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Names are often written as one word, as in "topnav" and "adbox".
_BOILERPLATE_NAME_PATTERN = re.compile(
    "(?:bottom|global|left|main|mobile|page|reader|right|site|sub(?=nav|menu)|top|user)?"
    f"({'|'.join(sorted(WRAPPER_WORDS - {'form'} | _OTHER_BOILERPLATE_WORDS))})"
    "s?(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_HIDDEN_CLASSES = frozenset(
    "hidden screen-reader-text skip-link sr-only visually-hidden".split()
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_ROLE_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
# Classes like has-sidebar, comments-open and tag-social describe a state or a topic, not a role.
_STATE_CLASS_PATTERN = re.compile(
    r"^(category|tag|is)[-_]|(^|[-_])(has|no|with|without)[-_]|[-_](closed|disabled|enabled|free|open)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORD_WITH_DIGIT_PATTERN = re.compile(r"(?<![^\W_])[^\W\d_]*+\d[^\W_]*+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementRole(NamedTuple):
    """An element's path segment (``step``), own bit flags (``traits``) and boilerplate keywords (``marks``).

    ``named_story`` is true if a class, ID or role identifies it as the article, regardless of its tag.
    """

    step: str
    traits: int
    marks: frozenset[str]
    named_story: bool


def classify_element(tag: str, attribute_text: str) -> ElementRole:
    """Classify an element from its own tag and attributes, ignoring the surrounding elements."""
    if not attribute_text:
        return _classify_by_attributes(tag, 0)
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    traits = LINK if tag == "a" and "href" in attributes else 0
    is_hidden = attributes.get("aria-hidden") == "true" or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if is_hidden or "hidden" in attributes:
        traits |= HIDDEN
    return _classify_by_attributes(
        tag, traits, *[attributes.get(name, "") for name in _ROLE_ATTRIBUTES]
    )


@lru_cache(maxsize=1024)
def _classify_by_attributes(
    tag: str,
    traits: int,
    class_list: str = "",
    own_id: str = "",
    role: str = "",
    item: str = "",
    label: str = "",
) -> ElementRole:
    classes = [
        name for name in class_list.split() if not _STATE_CLASS_PATTERN.search(name)
    ]
    # Ignore heading and anchor IDs and multi-word labels, which usually repeat a title.
    own_id = "" if tag in HEADING_TAGS or tag in ("a", "span") else own_id
    label = "" if " " in label else label
    words = [
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            " ".join([*classes, own_id, role, item, label])
        )
    ]
    boilerplate_words = {
        match[1] for match in map(_BOILERPLATE_NAME_PATTERN.fullmatch, words) if match
    } | {tag} & _BOILERPLATE_TAGS
    has_article_word = not _ARTICLE_WORDS.isdisjoint(words)

    traits |= (
        _TAG_FLAGS.get(tag, 0) | STORY * has_article_word | MAIN * (role == "main")
    )
    # A responsive class, as in "hidden md:block", makes the element visible again on wider screens.
    if not _HIDDEN_CLASSES.isdisjoint(classes) and ":" not in class_list:
        traits |= HIDDEN
    selectors = [f".{name}" for name in sorted(set(classes))] or [f"#{own_id}"] * bool(
        own_id
    )
    return ElementRole(
        tag + _WORD_WITH_DIGIT_PATTERN.sub("*", "".join(selectors)).lower(),
        traits,
        frozenset(boilerplate_words),
        has_article_word,
    )
