"""Classify HTML elements as content or boilerplate from their class, id and role attributes."""

import re
from collections.abc import Iterable
from enum import IntEnum


class Role(IntEnum):
    """Element roles, from most to least likely to contain the article. DOUBTFUL is resolved using other signals."""

    CONTENT = 0
    DOUBTFUL = 1
    CLUTTER = 2
    READER = 3
    FURNITURE = 4


# Keywords for user comments, followed by keywords that indicate clutter in any class name.
READER_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
STRONG_CLUTTER_WORDS = READER_WORDS | frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising breadcrumb breadcrumbs complementary contentinfo"
    " footer gdpr masthead nav navbar newsletter pagination popup promo sidebar sponsored subscribe toolbar"
    " topbar".split()
)
# Keywords that can also be topics, as in "related-work". They indicate clutter only alone or with layout words.
WEAK_CLUTTER_WORDS = frozenset(
    "alert banner consent cookie cookies copyright dialog foot login menu modal navigation notice pager related"
    " search share sharing side signup social sponsor widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
LAYOUT_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box button buttons col column container content form global icons info"
    " inline inner item items left links list main media message mobile outer overlay page panel posts primary right"
    " row secondary section site slot stories text this tools top unit user wrap wrapper".split()
)
# Names with these keywords describe page state, as in "comments-open", rather than the element's purpose.
STATE_WORDS = frozenset(
    "closed disabled enabled free has is no off on open with without".split()
)

WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def words_of(name: str) -> set[str]:
    """Tokenize a name in any casing style into a set of lowercase words."""
    return set(map(str.lower, WORD.findall(name)))


def role_of_words(words: set[str], is_class: bool, is_article: bool = False) -> Role:
    """Classify one tokenized name. Ids and headings often reuse a section's text, so they must match as a whole."""
    clutter_words = words & (
        STRONG_CLUTTER_WORDS
        if is_article
        else STRONG_CLUTTER_WORDS | WEAK_CLUTTER_WORDS
    )
    if not clutter_words:
        return Role.CONTENT
    unknown_words = {
        word
        for word in words - STRONG_CLUTTER_WORDS - WEAK_CLUTTER_WORDS - LAYOUT_WORDS
        if len(word) > 2
    }
    if words & STATE_WORDS or (
        unknown_words and not (is_class and clutter_words & STRONG_CLUTTER_WORDS)
    ):
        return Role.CONTENT if is_article else Role.DOUBTFUL
    return Role.READER if clutter_words & READER_WORDS else Role.CLUTTER


def role_of_names(tag: str, classes: Iterable[str], ids: Iterable[str]) -> Role:
    """Return the least content-like role across an element's classes and ids, ignoring topic classes on articles."""
    class_words = list(map(words_of, classes))
    is_article = tag in ("article", "main") or any(
        words & ARTICLE_WORDS and words <= LAYOUT_WORDS for words in class_words
    )
    roles = [role_of_words(words, True, is_article) for words in class_words]
    return max(
        [
            Role.CONTENT,
            *roles,
            *(role_of_words(words_of(name), False, is_article) for name in ids),
        ]
    )
