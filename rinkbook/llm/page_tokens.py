"""Tokenize HTML into tags and text runs, each annotated with its DOM context."""

import re
from collections import Counter
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

from rinkbook.sources.markup import ATTRIBUTE, ATTRIBUTES, COMMENT, FLAGS, decoded

# HTML elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without content, and elements implicitly closed by the next start tag of the same name.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is never rendered as text.
NON_RENDERED_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
)
# Words that identify an article header, as in ``entry-header``, and the markers removed from such a header.
ARTICLE_WORDS = frozenset("article entry post story".split())
HEADER_MARKERS = frozenset(("<header>", ".header", "#header"))
# Nesting depth is unbounded, so once an element has this many markers its children inherit only the
# persistent ones.
MAX_INHERITED_MARKERS = 64

_SKIPPED = "|".join(
    rf"{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*+>?|\Z)"
    for name in NON_RENDERED_TAGS
)
_MARKUP = re.compile(
    rf"<(?:{COMMENT}|{_SKIPPED}|(/?)([a-z][^\s/>]*+)({ATTRIBUTES})>?)", FLAGS
)
# Class names like ``has-sidebar`` or ``tag-social`` are modifiers and don't identify the element's purpose.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|no|with|tag|category)[-_]", FLAGS)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Labels describing the enclosing elements: ``<nav>``, ``role:menu``, ``hidden``, ``.word`` for a word in a
# class name or a single-word id, and ``#word`` for a word in a multi-word id.
Markers = frozenset[str]


class DomContext(NamedTuple):
    """A node's enclosing block tag, link state and ancestor markers, plus those inside its article, if any."""

    block: str = "body"
    in_link: bool = False
    marks: Markers = frozenset()
    in_article: Markers | None = None


class Token(NamedTuple):
    """A ``tag`` with the contexts outside and inside its element, or a ``text`` run, where both are equal."""

    tag: str
    text: str
    outside: DomContext
    inside: DomContext


def _split_names(names: str) -> list[str]:
    unqualified = (name for name in names.split() if not _QUALIFIER.search(name))
    return [word.lower() for name in unqualified for word in _NAME_PART.findall(name)]


def _enter_element(
    parent: DomContext,
    name: str,
    attributes: str,
    persistent_markers: Container[str],
    is_article: Callable[[Markers], bool],
) -> DomContext:
    """Return the context inside an element. Articles are marked as ``div`` so markers don't reveal them."""
    attrs = {
        key.lower(): "".join(values) for key, *values in ATTRIBUTE.findall(attributes)
    }
    classes = _split_names(attrs.get("class", ""))
    id_words = _split_names(attrs.get("id", ""))
    own_markers = {f".{word}" for word in classes} | {
        ("#" if id_words[1:] else ".") + word for word in id_words
    }
    own_markers |= attrs.keys() & {"hidden"}
    if name != "a":
        own_markers.add("<div>" if name == "article" else f"<{name}>")
    if (role := attrs.get("role")) and role != "article":
        own_markers.add(f"role:{role}")

    def merge_markers(markers: Markers) -> Markers:
        inherited = (
            markers
            if len(markers) < MAX_INHERITED_MARKERS
            else (marker for marker in markers if marker in persistent_markers)
        )
        return frozenset(own_markers).union(inherited)

    markers, in_article = merge_markers(parent.marks), None
    if name in ("html", "body", "main") or role == "main":
        markers = frozenset()
    elif ARTICLE_WORDS.intersection(classes + id_words) and parent.marks.isdisjoint(
        HEADER_MARKERS
    ):
        markers -= HEADER_MARKERS
    if parent.in_article is not None:
        # Drop header markers inside an article, since its header contains the title.
        markers, in_article = (
            markers - HEADER_MARKERS,
            merge_markers(parent.in_article) - HEADER_MARKERS,
        )
    elif "article" in (name, role) and is_article(markers):
        in_article = frozenset()
    return DomContext(
        name if name in BLOCK_TAGS else parent.block,
        parent.in_link or name == "a",
        markers,
        in_article,
    )


def tokenize_html(
    html: str,
    persistent_markers: Container[str] = (),
    is_article: Callable[[Markers], bool] = lambda markers: True,
) -> Iterator[Token]:
    """Yield a page's tags and decoded text in a single pass, tolerating unclosed and unmatched tags.

    ``is_article`` receives the markers of each ``article`` element and decides whether to treat it as one.
    """
    tag_stack = []
    context_stack = [DomContext()]
    open_counts = Counter()
    context_cache = {}

    def close_element(name: str) -> Token:
        while True:
            inside = context_stack.pop()
            closed_tag = tag_stack.pop()
            open_counts[closed_tag] -= 1
            if closed_tag == name:
                return Token(name, "", context_stack[-1], inside)

    parts = iter([None, None, None, *_MARKUP.split(html)])
    for slash, name, attributes, text in zip(parts, parts, parts, parts):
        name = name and name.lower()
        if slash and open_counts[name]:
            yield close_element(name)
        elif slash or name in VOID_TAGS or (name == "svg" and attributes.endswith("/")):
            yield Token(name, "", context_stack[-1], context_stack[-1])
        elif name:
            if name in BLOCK_TAGS and open_counts["p"]:
                close_element("p")
            if (name in IMPLICITLY_CLOSED_TAGS and context_stack[-1].block == name) or (
                name == "a" and open_counts["a"]
            ):
                close_element(name)
            if (element := (context_stack[-1], name, attributes)) not in context_cache:
                context_cache[element] = _enter_element(
                    *element, persistent_markers, is_article
                )
            tag_stack.append(name)
            context_stack.append(context_cache[element])
            open_counts[name] += 1
            yield Token(name, "", *context_stack[-2:])
        if text:
            yield Token("", decoded(text), context_stack[-1], context_stack[-1])
