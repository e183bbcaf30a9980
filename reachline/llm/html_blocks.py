"""Split an HTML page into text blocks, each labelled with its page region.

The scanner handles any input in linear time. As in a browser, an end tag also closes any unclosed elements inside it.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# A block's page region according to the markup: boilerplate, content, or neither.
FURNITURE = "furniture"
CONTENT = "content"
UNMARKED = "unmarked"

# A class, id or role that could indicate either boilerplate or content. Resolved later from the element's text.
AMBIGUOUS = "doubtful"

# The header of an article. Its headings are content and the rest is boilerplate.
_TITLE = "title"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTENT_TAGS = frozenset("article main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset(
    """address blockquote body caption center dd details div dl dt fieldset figcaption figure head hgroup hr html
    legend li ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _CONTENT_TAGS | _HEADING_TAGS | _LAYOUT_TAGS
_AUTO_CLOSING_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords found in class, id and role attributes: ads, other boilerplate, layout regions (whose names are also used
# for content wrappers), and generic words that carry no signal.
_AD_KEYWORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """breadcrumb breadcrumbs comment comments consent cookie cookies newsletter notice pagination related replies share
    social subscribe""".split()
)
_REGION_KEYWORDS = frozenset(
    """banner complementary contentinfo footer header masthead menu modal nav navbar navigation popup sidebar
    widget""".split()
)
_GENERIC_KEYWORDS = frozenset(
    """area bar block bottom box buttons col column container form global icons inner item left links list outer page
    posts primary right secondary section signup site slot top unit wrap wrapper""".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{8,})")


class Block(NamedTuple):
    text: str
    link_density: float
    part: str
    is_heading: bool
    is_doubtful: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    part: str = UNMARKED
    in_link: bool = False
    in_heading: bool = False
    is_hidden: bool = False
    in_bare_form: bool = False
    is_doubtful: bool = False


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield the visible text blocks in page order. A block ends at a block-level tag or two consecutive ``<br>``."""
    stack = [_Element()]
    open_counts = Counter()
    fragments = []
    after_break = False

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    for text, tag, is_end_tag, attributes in _scan(page):
        if text and not stack[-1].is_hidden:
            fragments.append((_unescape_html(text), stack[-1].in_link))
            after_break = after_break and text.isspace()
        if tag in _BLOCK_TAGS or tag == "br" and after_break:
            yield from _build_block(fragments, stack[-1])
            fragments = []
        if tag == "br":
            fragments.append((" ", False))
            after_break = True
        if is_end_tag:
            close_tag(tag)
        elif tag:
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _AUTO_CLOSING_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
                stack.append(_create_child_element(stack[-1], tag, attributes))
                open_counts[tag] += 1
    yield from _build_block(fragments, stack[-1])


def _scan(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_end_tag, attributes)`` for each run of text and the tag that follows it.

    Comments, declarations and non-rendered elements such as scripts are yielded with an empty tag name.
    """
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        text = page[position : markup.start()]
        tag = (markup[2] or "").lower()
        position = markup.end()
        if tag in _NON_RENDERED_TAGS and not markup[1] and not markup[3].endswith("/"):
            tag, position = "", _CLOSING_TAG_PATTERNS[tag].search(page, position).end()
        yield text, tag, bool(markup[1]), markup[3]
    yield page[position:], "", False, ""


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = (
        dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
        if attributes and tag not in ("html", "body")
        else {}
    )
    names = " ".join(attrs[key] for key in ("class", "id", "role") if key in attrs)
    category, keywords = _classify_element_names(names)
    is_content = tag in _CONTENT_TAGS or tag in _BLOCK_TAGS and category == CONTENT
    is_hidden = (
        tag in _WIDGET_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )

    region = parent.part
    in_bare_form = parent.in_bare_form
    if tag not in _BLOCK_TAGS:
        is_hidden = (
            is_hidden
            or category == FURNITURE
            and (region != CONTENT or not keywords.isdisjoint(_AD_KEYWORDS))
        )
    elif tag == "main" or region == _TITLE and tag in _HEADING_TAGS:
        region, in_bare_form = CONTENT, False
    elif region == CONTENT and (tag == "header" or "header" in keywords):
        region = _TITLE
    elif tag in _BOILERPLATE_TAGS or category == FURNITURE:
        # Some sites wrap the whole page in a form, so content inside an otherwise unmarked form is still recognized.
        region, in_bare_form = (
            FURNITURE,
            tag == "form" and region == UNMARKED and category != FURNITURE,
        )
    elif is_content and (region not in (FURNITURE, _TITLE) or in_bare_form):
        region, in_bare_form = CONTENT, False
    is_ambiguous = not is_content and (
        parent.is_doubtful or tag in _BLOCK_TAGS and category == AMBIGUOUS
    )
    in_link = parent.in_link or tag == "a" and "href" in attrs
    in_heading = parent.in_heading or tag in _HEADING_TAGS
    return _Element(
        tag,
        region,
        in_link,
        in_heading,
        parent.is_hidden or is_hidden,
        in_bare_form,
        is_ambiguous,
    )


def _classify_element_names(names: str) -> tuple[str, set[str]]:
    """Classify an element by its class, id and role names, returning the category and each name's main keyword.

    The main keyword is the last non-generic word: ``user-comments`` is boilerplate, but ``comments-open`` and
    ``social-history`` are not. A layout region with a modifier, as in ``content-sidebar``, may be a wrapper and is
    ambiguous. So is an element with both content and boilerplate names.
    """
    categories, keywords = set(), set()
    for name in _MODIFIER_CLASS_PATTERN.sub("", names).split():
        *modifiers, keyword = [
            word for word in re.findall("[a-z]+", name) if word not in _GENERIC_KEYWORDS
        ] or [""]
        keywords.add(keyword)
        boilerplate_flags = [
            word in _BOILERPLATE_KEYWORDS or word in _REGION_KEYWORDS
            for word in modifiers
        ]
        if keyword in _BOILERPLATE_KEYWORDS or not _AD_KEYWORDS.isdisjoint(
            modifiers[:1]
        ):
            categories.add(FURNITURE)
        elif keyword in _REGION_KEYWORDS:
            categories.add(FURNITURE if all(boilerplate_flags) else AMBIGUOUS)
        elif keyword in _CONTENT_KEYWORDS or not _CONTENT_KEYWORDS.isdisjoint(
            modifiers
        ):
            categories.add(AMBIGUOUS if any(boilerplate_flags) else CONTENT)
    if categories >= {CONTENT, FURNITURE}:
        return AMBIGUOUS, keywords
    return (
        next(
            (label for label in (FURNITURE, AMBIGUOUS, CONTENT) if label in categories),
            UNMARKED,
        ),
        keywords,
    )


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating decimal ones over eight digits (all invalid) to avoid Python's digit limit."""
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _build_block(
    fragments: list[tuple[str, bool]], element: _Element
) -> Iterator[Block]:
    words = "".join(fragment for fragment, _ in fragments).split()
    if words:
        text = " ".join(words)
        link_text = "".join(fragment for fragment, in_link in fragments if in_link)
        link_density = len("".join(link_text.split())) / (len(text) - len(words) + 1)
        region = FURNITURE if element.part == _TITLE else element.part
        yield Block(text, link_density, region, element.in_heading, element.is_doubtful)
