"""Parse HTML into elements and text fragments, tolerating malformed markup as browsers do."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from panelkit.llm.html_roles import ARTICLE_WORDS, Role, role_of_names, words_of

# HTML tags grouped by structural role. All other tags are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form head header html main menu nav section"
    " td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table tbody tfoot th"
    " thead tr ul".split()
)
LINE_BREAK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | {"br", "hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
FURNITURE = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)
CONTROL_TAGS = frozenset("button input select textarea".split())
# A header inside these elements is part of the content rather than the site header.
SECTION_TAGS = frozenset("article main section".split())
# Inside these elements, classes such as "comment" are only used for syntax highlighting.
CODE_TAGS = frozenset(["code", "pre"])
# Open elements that each start tag implicitly closes. Paragraphs are handled separately.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Prefixes of state and topic classes, which vary between pages that share a template.
DYNAMIC_CLASS_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-", "author-")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element spanning the text fragments ``Tree.pieces[first:last]``.

    ``exact_step`` is a selector built from the tag and classes. ``step`` omits classes with digits, which are often
    page-specific. The parser counts the element's direct ``characters`` and ``links``. Page scoring adds the counts
    of children that are not ``dropped`` and populates the remaining fields.
    """

    tag: str
    step: str
    exact_step: str
    parent: "Element | None" = None
    role: Role = Role.CONTENT
    sectioned: bool = False
    listing: bool = False
    article: "Element | None" = None
    previous: "Element | None" = None
    first: int = 0
    last: int | None = None
    characters: int = 0
    linked: int = 0
    links: int = 0
    controls: int = 0
    visible: int = 0
    holds_title: bool = False
    titled: bool = False
    has_prose: bool = False
    dropped: bool = False
    trust: float = 1.0
    score: float = 0.0


class Tree:
    """A parsed page: ``elements`` in document order (body first) and ``pieces`` as ``(element, text)`` pairs."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", "body")]
        self.pieces: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._closed = None
        self._open = Counter()
        self._in_link = False
        position = 0
        while markup := MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if tag in LINE_BREAK_TAGS:
                self.pieces.append((self._current, " "))
            elif tag in CONTROL_TAGS and not markup[1]:
                self._current.controls += "hidden" not in markup[3].lower()
            if markup[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                end_tag = re.compile(f"</{tag}", re.IGNORECASE).search(html, position)
                position = end_tag.start() if end_tag else len(html)
            elif tag and tag not in VOID_TAGS and tag not in ("html", "head", "body"):
                self._start(tag, markup[3])
            if tag in LINE_BREAK_TAGS:
                self.pieces.append((self._current, " "))
        self._add_text(html[position:])

    def _add_text(self, raw: str) -> None:
        if raw:
            # Character references with thousands of digits are invalid and can exceed Python's int conversion limit.
            text = (
                unescape(re.sub(r"&#\d{4000,};?", "\ufffd", raw)) if "&" in raw else raw
            )
            self.pieces.append((self._current, text))
            n_chars = len(text.strip())
            self._current.characters += n_chars
            self._current.linked += n_chars * self._in_link

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attrs.lower()
            self._current.links += self._in_link
        if tag in LINE_BREAK_TAGS:
            self._end("p")
        while self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._current.tag)
        if tag not in LINE_BREAK_TAGS and raw_attrs.endswith("/"):
            return
        element = _create_element(tag, raw_attrs, self._current)
        # Track other inline elements only if they are clutter or are needed to match end tags inside clutter.
        if (
            tag in LINE_BREAK_TAGS
            or tag in CODE_TAGS
            or element.role > Role.DOUBTFUL
            or self._open[tag]
        ):
            element.first = len(self.pieces)
            if self._closed and self._closed.parent is self._current:
                element.previous = self._closed
            self.elements.append(element)
            self._open[tag] += 1
            self._current = element

    def _end(self, tag: str) -> None:
        if tag == "a" or tag in CONTAINER_TAGS:
            self._in_link = False
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._open[self._current.tag] -= 1
            self._current.last = len(self.pieces)
            self._closed, self._current = self._current, self._current.parent


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    in_code_block = tag in CODE_TAGS or (parent.listing and tag not in CONTAINER_TAGS)
    role = (
        Role.FURNITURE
        if tag in FURNITURE
        else Role.CLUTTER if tag == "form" else Role.CONTENT
    )
    element = Element(
        tag,
        tag,
        tag,
        parent,
        role,
        parent.sectioned or tag in SECTION_TAGS,
        in_code_block,
        parent.article,
    )
    attrs = {
        name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(raw_attrs)
    }
    if not in_code_block and not attrs.keys().isdisjoint(("class", "id", "role")):
        _set_steps_and_role(element, attrs)
    has_hidden_style = "style" in attrs and HIDDEN_STYLE.search(attrs["style"].lower())
    is_hidden = (
        has_hidden_style
        or "hidden" in attrs
        or attrs.get("aria-hidden", "").lower() == "true"
    )
    if is_hidden or (tag == "header" and not element.sectioned):
        element.role = Role.FURNITURE
    if element.role <= Role.DOUBTFUL and (
        tag == "article" or attrs.get("role", "").lower() == "article"
    ):
        element.article = element
    return element


def _set_steps_and_role(element: Element, attrs: dict[str, str]) -> None:
    """Set an element's selectors and role from its classes, id and ARIA role."""
    tag = element.tag
    aria_role = attrs.get("role", "").lower()
    classes = sorted(
        {
            f".{name}"
            for name in attrs.get("class", "").split()
            if not name.startswith(DYNAMIC_CLASS_PREFIXES)
        }
    )
    # Ignore ids on headings and paragraphs, which are usually slugs of their text.
    ids = (
        [f"#{name}" for name in attrs.get("id", "").split()]
        if tag in CONTAINER_TAGS or tag in ("ol", "ul")
        else []
    )
    selectors = classes or ids
    element.step = "".join(
        [
            tag,
            *(
                selector
                for selector in selectors
                if not any(map(str.isdigit, selector))
            ),
        ]
    ).lower()
    element.exact_step = "".join([tag, *selectors]).lower()

    words = words_of(" ".join([*classes, *ids]))
    element.sectioned |= aria_role in SECTION_TAGS or not ARTICLE_WORDS.isdisjoint(
        words
    )
    name_role = role_of_names(
        aria_role if aria_role in SECTION_TAGS else tag, [*classes, aria_role], ids
    )
    element.role = max(
        element.role,
        name_role,
        Role.CLUTTER if "header" in words and not element.sectioned else name_role,
    )
