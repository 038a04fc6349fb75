"""Parse HTML into plain text, with one line per block element."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# HTML tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary "
    "table th tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, and keywords in a class, id or role, that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_COMMENT = r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
_TAG = re.compile(
    _COMMENT + r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Element:
    """An HTML element and the flags that classify its text. ``block`` is the nearest block element, possibly itself.

    Text in an ``is_silent`` element is always excluded from the main content. Text in an ``is_doubtful`` element
    is likely boilerplate, and is included only if the element wraps the main content.
    """

    tag: str
    parent: Element | None = None
    block: Element | None = None
    classes: str = ""
    is_silent: bool = False
    is_link: bool = False
    is_doubtful: bool = False
    is_content: bool = False

    @property
    def is_box(self) -> bool:
        """Whether the element is a layout container."""
        return self.tag in _CONTAINER_TAGS

    @property
    def is_prose(self) -> bool:
        """Whether the element is a paragraph or a heading."""
        return self.tag == "p" or self.tag in _HEADING_TAGS


@dataclass
class Line:
    """The text of one block, with character references decoded and whitespace collapsed."""

    text: str
    link_length: int
    block: Element


def parse_lines(page: str) -> tuple[list[Line], list[Element]]:
    """Return the page's lines and block elements in document order. Unclosed and unmatched tags are tolerated."""
    root = Element("")
    root.block = current = root
    lines, blocks, parts, link_length, open_tag_counts = [], [root], [], 0, Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tag_counts[closed_tag] -= 1

    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text and not current.is_silent:
            parts.append(html.unescape(text))
            link_length += len(" ".join(parts[-1].split())) if current.is_link else 0
        if parts and (tag in _BLOCK_TAGS or tag is None):
            if collapsed := " ".join("".join(parts).split()):
                lines.append(Line(collapsed, link_length, current.block))
            parts, link_length = [], 0
        if is_end_tag and open_tag_counts[tag]:
            close_tag(tag)
        elif tag and not is_end_tag:
            while tag in _IMPLICITLY_CLOSED_BY.get(current.block.tag, ()):
                close_tag(current.block.tag)
            if tag not in _VOID_TAGS and not f" {attributes}".endswith(
                ("'/", '"/', " /")
            ):
                current = _build_element(tag, attributes, current)
                open_tag_counts[tag] += 1
                if current.block is current:
                    blocks.append(current)
    return lines, blocks


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield (preceding text, is_end_tag, tag name, attributes) per tag. The name is None at the end of the page."""
    position = 0
    while tag_match := _TAG.search(page, position):
        tag = (tag_match[2] or "").lower()
        text = page[position : tag_match.start()]
        position = tag_match.end()
        if (
            tag in _RAW_TEXT_TAGS
            and not tag_match[1]
            and not tag_match[3].endswith("/")
        ):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, position)
            position = end_match.start() if end_match else len(page)
            tag = ""
        yield text, bool(tag_match[1]), tag, tag_match[3] or ""
    yield page[position:], False, None, ""


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        parent.block,
        is_silent=parent.is_silent or tag in _BOILERPLATE_TAGS,
    )
    element.is_link = parent.is_link or tag == "a" and "href" in attributes.lower()
    element.is_doubtful, element.is_content = tag in ("form", "header"), tag in (
        "article",
        "main",
    )
    if attributes and tag not in ("html", "body"):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element.classes, role = values.get("class", ""), values.get("role", "")
        words = _NAME_WORD.findall(
            f"{element.classes} {role} {'' if tag in _HEADING_TAGS else values.get('id', '')}"
        )
        element.is_doubtful |= any(
            word.lower().rstrip("0123456789") in _BOILERPLATE_KEYWORDS for word in words
        )
        element.is_content |= role == "main" or values.get("itemprop") == "articleBody"
        element.is_silent |= "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
    if tag in _BLOCK_TAGS:
        element.block = element
    else:
        element.is_silent |= element.is_doubtful
    return element
