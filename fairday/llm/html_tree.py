"""A lenient, non-recursive HTML parser that runs in linear time on any input."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend main
    menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Each alternative succeeds once its prefix matches, at worst consuming the rest of the page, so nothing is rescanned.
_MARKUP = re.compile(
    r"""
      <!-- (?: -?> | .*? (?:--!?>|\Z) )
    | < (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes> (?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+ ) >?
    | < [!?/] [^>]*+ >?
    """,
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERLONG_NUMBER = re.compile(r"&#(\d{9,});?")


@dataclass(eq=False)
class Element:
    """``number`` is the index in document order, so parents come first. ``block`` is the nearest enclosing block."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False
    in_code: bool = False


class Fragment(NamedTuple):
    """Decoded text and its containing element. Fragments with the same ``run`` have no block boundary between them."""

    run: int
    element: Element
    text: str


class Page:
    """The elements and text fragments of a parsed page. Scripts, styles, comments and the title are skipped."""

    def __init__(self, html: str):
        root = Element(0, "", {}, None)
        root.block = root
        self.elements, self.fragments = [root], []
        self._current = root
        self._open = Counter()
        self._run = 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closing"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
                end_tag = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif tag:
                self._start(tag, markup["attributes"])
        self._text(html[position:])

    def _text(self, text: str) -> None:
        if "&" in text:
            # Python rejects very long integer strings. Truncate to eight digits, which still exceeds the Unicode range.
            text = unescape(
                _OVERLONG_NUMBER.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:8]};", text
                )
            )
        if text:
            self.fragments.append(Fragment(self._run, self._current, text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._run += 1
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._current.block.tag)
        elif tag == "br":
            self._text(" ")
        elif tag == "a":
            self._end("a")
        if (
            tag in VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        parent = self._current
        in_link = parent.in_link or tag == "a" and "href" in attrs
        in_code = parent.in_code or tag in ("code", "pre")
        element = Element(
            len(self.elements), tag, attrs, parent, parent.block, in_link, in_code
        )
        if tag in BLOCK_TAGS:
            element.block = element
        self.elements.append(element)
        self._current = element
        self._open[self._scope(tag)] += 1

    def _scope(self, tag: str) -> tuple[str, int]:
        """Return the key for matching start and end tags. Formatting tags match only within the same block."""
        return tag, self._current.block.number if tag in FORMATTING_TAGS else 0

    def _end(self, tag: str) -> None:
        self._run += tag in BLOCK_TAGS
        if tag == "br":
            self._text(" ")
        is_open = self._open[self._scope(tag)] > 0
        while is_open:
            closed = self._current
            self._open[self._scope(closed.tag)] -= 1
            self._run += closed.tag in BLOCK_TAGS
            self._current, is_open = closed.parent, closed.tag != tag
