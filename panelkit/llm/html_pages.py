"""Score a page's elements to find the main article container and filter out boilerplate."""

import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import cached_property
from itertools import accumulate

from panelkit.llm.html_roles import Role, role_of_words, words_of
from panelkit.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Tree,
)

# Fraction of a container's score propagated to its parent. Above 0.5, a parent outscores two equal children.
PARENT_SHARE = 0.6
# Score multiplier for an element's subtree, by role. User comments are often many times longer than the article.
ROLE_WEIGHTS = {
    Role.CONTENT: 1,
    Role.DOUBTFUL: 0.5,
    Role.CLUTTER: 0.05,
    Role.READER: 0.001,
    Role.FURNITURE: 0,
}
# Link density above which a container is treated as a link list. The second threshold applies to DOUBTFUL elements.
MENU_LINK_SHARE, DOUBTFUL_LINK_SHARE = 0.8, 0.4
# Minimum mean anchor text length for links to count as citations rather than menu entries.
CITATION_CHARACTERS = 25
# A form with more characters per control than this is treated as a page wrapper.
CHARACTERS_PER_CONTROL = 40
# Minimum boilerplate length. Shorter repeated blocks are labels, such as "Ingredients", and are kept.
BOILERPLATE_CHARACTERS = 20


class Page:
    """A parsed and scored page. A path is the sequence of selectors from the body down to a container."""

    def __init__(self, html: str):
        tree = Tree(html)
        self.elements = tree.elements
        self.pieces = tree.pieces
        self._settle_roles()
        self._add_up()

    def best_paths(self) -> tuple[str | None, str | None]:
        """Return the general and exact paths of the best article container, or ``(None, None)`` if there is none."""
        steps = [
            (element.step, element.exact_step)
            for element in _self_and_ancestors(self._best_container)
        ]
        return tuple(map(" ".join, zip(*reversed(steps)))) or (None, None)

    def ballot(self) -> tuple[str | None, str | None, int | None, list[int]]:
        """Return the page's vote: its best paths, the article hash and the hashes of candidate boilerplate blocks."""
        ancestors = set(_self_and_ancestors(self._best_container))
        block_hashes = (
            sorted(
                {self._key(block) for block in self._blocks() if block not in ancestors}
            )
            if ancestors
            else []
        )
        return (
            *self.best_paths(),
            self._key(self._best_container) if block_hashes else None,
            block_hashes,
        )

    def main_text(
        self, paths: list[str], boilerplate: Collection[int] = ()
    ) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first path with non-boilerplate text, falling back to the page's best path."""
        children = defaultdict(list)
        for element in self.elements:
            for step in {element.step, element.exact_step} if element.trust else ():
                children[element.parent, step].append(element)
        repeated_blocks = (
            {block for block in self._blocks() if self._key(block) in boilerplate}
            if boilerplate
            else set()
        )
        for path in filter(None, [*paths, self.best_paths()[1]]):
            containers = [
                node
                for node in _containers_at(path, children)
                if repeated_blocks.isdisjoint(_self_and_ancestors(node))
            ]
            full_text = self._text(containers, set())
            excluded = {
                block
                for block in repeated_blocks
                if block.characters >= BOILERPLATE_CHARACTERS
            }
            cleaned_text = self._text(containers, excluded) if excluded else full_text
            # If most of an article repeats on its host, treat it as republished content rather than boilerplate.
            if full_text:
                return (
                    cleaned_text
                    if 2 * len(cleaned_text) > len(full_text)
                    else full_text
                ), path
        return "", None

    def _settle_roles(self) -> None:
        """Reclassify page wrappers as content and nested articles as user comments, then compute ``trust`` weights."""
        articles_with_paragraphs = set()
        for element in reversed(self.elements):
            element.visible += element.characters
            element.holds_title |= element.tag == "h1"
            if (
                element.tag == "p"
                and element.characters
                and element.parent.tag not in ("header", "footer")
            ):
                articles_with_paragraphs.add(element.article)
            if element.parent and element.role < Role.READER:
                element.parent.visible += element.visible
                element.parent.controls += element.controls
                element.parent.holds_title |= element.holds_title
        for element in self.elements[1:]:
            if (
                element.role == Role.CLUTTER
                and 2 * element.visible > self.elements[0].visible
            ):
                is_wrapper_form = (
                    element.tag == "form"
                    and element.visible > CHARACTERS_PER_CONTROL * element.controls
                )
                element.role = (
                    Role.CONTENT
                    if is_wrapper_form or element.holds_title
                    else element.role
                )
            outer_article = element.parent.article
            if (
                element.article is element
                and outer_article
                and outer_article in articles_with_paragraphs
            ):
                element.role = element.role if element.holds_title else Role.READER
            element.trust = element.parent.trust * ROLE_WEIGHTS[element.role]

    def _add_up(self) -> None:
        for element in self.elements:
            element.score = element.characters - element.linked
        for element in reversed(self.elements[1:]):
            element.has_prose |= (
                element.tag in PARAGRAPH_TAGS and element.characters > element.linked
            )
            if element.role == Role.DOUBTFUL:
                is_link_dense = (
                    element.linked > DOUBTFUL_LINK_SHARE * element.characters
                )
                element.dropped |= is_link_dense or (
                    "." in element.exact_step and _is_short_fragment(element)
                )
            element.dropped |= element.role > Role.DOUBTFUL
            if _is_link_list(element):
                element.dropped |= not self._is_cited(element)
            elif not element.dropped:
                parent = element.parent
                parent.characters += element.characters
                parent.linked += element.linked
                parent.links += element.links
                parent.has_prose |= element.has_prose
                parent.titled |= element.titled or element.tag == "h1"
                parent.score += element.score * (
                    PARENT_SHARE if element.tag in CONTAINER_TAGS else 1
                )

    def _is_cited(self, link_list: Element) -> bool:
        """Return whether a link list is article content. Also drops a preceding heading such as "Related posts"."""
        heading = (
            link_list.previous
            if link_list.previous and link_list.previous.tag in HEADING_TAGS - {"h1"}
            else None
        )
        if heading:
            words = words_of(
                " ".join(text for _, text in self.pieces[heading.first : heading.last])
            )
            heading.dropped = role_of_words(words, is_class=False) > Role.DOUBTFUL
            return not heading.dropped
        has_long_links = link_list.linked >= CITATION_CHARACTERS * link_list.links
        return link_list.tag in ("ol", "td", "ul") and (
            bool(link_list.article) or has_long_links
        )

    @cached_property
    def _best_container(self) -> Element | None:
        containers = (
            element
            for element in self.elements
            if element.tag in CONTAINER_TAGS and not element.dropped
        )
        best = max(
            containers,
            key=lambda element: element.score
            * element.trust
            * (2 if element.article else 1),
        )
        if not best.score * best.trust:
            return None
        if best.article:
            outer_article = best.article.parent.article
            return (
                outer_article
                if outer_article and outer_article.titled and not best.article.titled
                else best.article
            )
        wrapper = best.parent
        return (
            wrapper
            if wrapper and wrapper.parent and wrapper.titled and not best.titled
            else best
        )

    def _blocks(self) -> Iterator[Element]:
        """Yield boilerplate candidates: non-empty containers with a class or id, and non-empty DOUBTFUL elements.

        Plain paragraphs are skipped because they always count as article content.
        """
        for element in self.elements:
            is_named_container = element.tag in CONTAINER_TAGS and element.tag not in (
                "td",
                element.exact_step,
            )
            if (
                (is_named_container or element.role == Role.DOUBTFUL)
                and element.trust > ROLE_WEIGHTS[Role.CLUTTER]
                and element.characters
            ):
                yield element

    def _key(self, element: Element) -> int:
        """Return a hash of the element's selector (``step``) and text."""
        checksum = self._checksums[element.last or -1] - self._checksums[element.first]
        return (zlib.crc32(element.step.encode(), element.visible) << 31) ^ checksum

    @cached_property
    def _checksums(self) -> list[int]:
        return [
            0,
            *accumulate(zlib.crc32(text.strip().encode()) for _, text in self.pieces),
        ]

    def _text(self, containers: list[Element], excluded: set[Element]) -> str:
        included = set(containers)
        for element in self.elements if containers else ():
            if (
                element.parent in included
                and not element.dropped
                and element not in excluded
            ):
                included.add(element)
        return " ".join(
            "".join(
                text for element, text in self.pieces if element in included
            ).split()
        )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_link_list(element: Element) -> bool:
    has_multiple_links = (
        element.tag in ("div", "ol", "section", "td", "ul") and element.links > 1
    )
    return has_multiple_links and element.linked > MENU_LINK_SHARE * element.characters


def _is_short_fragment(element: Element) -> bool:
    """Return whether a container has only short, non-paragraph text, like a button or label."""
    return (
        element.tag in CONTAINER_TAGS
        and not element.has_prose
        and element.characters < 2 * BOILERPLATE_CHARACTERS
    )


def _containers_at(path: str, children: dict[tuple, list[Element]]) -> list[Element]:
    """Return the highest-scoring element at ``path``, plus any matching siblings the article may span."""
    matches = [None]
    for step in path.split(" "):
        matches = [child for parent in matches for child in children[parent, step]]
    if not matches:
        return []
    best = max(matches, key=lambda element: element.score * element.trust)
    if best.tag == "section" or (best.tag == "div" and step != "div"):
        return [
            sibling
            for sibling in children[best.parent, step]
            if sibling is best or not sibling.dropped
        ]
    return [best]
