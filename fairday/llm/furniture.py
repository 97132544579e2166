"""Markup-based detection of boilerplate elements such as menus, adverts and comment sections."""

import re
from itertools import takewhile

from fairday.llm.html_tree import HEADING_TAGS, Element, Page

# Tags, ARIA roles, and class or id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot alert aside consent copyright disclaimer disqus foot gdpr header login masthead
    modal navbar navigation notice notification overlay pager pagination popup promo recommended related replies reply
    respond share sharing side signup social subscribe toolbar topbar widget""".split()
)
# These stems also match inside longer words, such as sitefooter or topnav.
BOILERPLATE_STEMS = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|nav$|newsletter|sidebar|sponsor"
)
HEADER_WORDS = frozenset("banner header masthead topbar".split())
# In classes such as has-sidebar or tag-social, the words after the qualifier do not describe the element itself.
QUALIFIERS = frozenset("category has no tag with without".split())
# Classes with these suffixes, such as comments-open, describe a state rather than the element's purpose.
STATES = frozenset("closed disabled enabled open".split())

_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PART = re.compile(r"[A-Za-z\d]+")
_GENERATED_NAME = re.compile(r"\d[A-Za-z]")
_INVISIBLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)


def extract_hints(element: Element) -> set[str]:
    """Tokenize an element's classes and id, ignoring generated names, highlighted code and heading anchors."""
    if element.in_code or not element.attributes:
        return set()
    names = element.attributes.get("class", "").split()
    names += (
        [] if element.tag in HEADING_TAGS else element.attributes.get("id", "").split()
    )
    hints = set()
    for name in names:
        parts = (
            part for part in _PART.findall(name) if not _GENERATED_NAME.search(part)
        )
        words = [word.lower() for part in parts for word in _WORD.findall(part)]
        if STATES.isdisjoint(words[-1:]):
            hints.update(takewhile(lambda word: word not in QUALIFIERS, words))
    return hints


def is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_boilerplate(element: Element, hints: set[str]) -> bool:
    attributes = element.attributes
    if (
        element.tag in BOILERPLATE_TAGS
        or element.tag in ("html", "body")
        or not attributes
    ):
        return element.tag in BOILERPLATE_TAGS
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    has_hidden_style = _INVISIBLE.search(attributes.get("style", "")) is not None
    has_keyword = any(
        word in BOILERPLATE_WORDS or BOILERPLATE_STEMS.search(word) for word in hints
    )
    return (
        has_hidden_attribute
        or has_hidden_style
        or has_keyword
        or attributes.get("role") in BOILERPLATE_ROLES
    )


def _find_comment_sections(page: Page) -> set[int]:
    """Return the indices of elements that start with a heading such as "3 comments"."""
    headings = (
        fragment for fragment in page.fragments if fragment.element.tag in HEADING_TAGS
    )
    return {
        heading.parent.number
        for _, heading, text in headings
        if heading.number == heading.parent.number + 1
        and _COMMENTS_HEADING.fullmatch(text.strip())
    }


def _find_layout_wrappers(page: Page, hints: list[set[str]]) -> set[int]:
    """Find wrappers around most of the page's text: a sidebar containing another, or a form with a menu or sidebar."""
    char_counts = [0] * len(page.elements)
    for fragment in page.fragments:
        char_counts[fragment.element.number] += len(fragment.text.strip())
    half_total = sum(char_counts) / 2
    wrappers = set()
    contains_sidebar = set()
    contains_menu = set()
    for element in reversed(page.elements[1:]):
        idx = element.number
        parent_idx = element.parent.number
        char_counts[parent_idx] += char_counts[idx]
        if element.tag == "form":
            is_layout = idx in contains_menu or idx in contains_sidebar
        else:
            is_layout = (
                idx in contains_sidebar
                and "sidebar" in hints[idx]
                and element.tag not in BOILERPLATE_TAGS
            )
        if is_layout and char_counts[idx] > half_total:
            wrappers.add(idx)
        if (
            idx in contains_sidebar
            or element.tag == "aside"
            or hints[idx] == {"sidebar"}
        ):
            contains_sidebar.add(parent_idx)
        if (
            idx in contains_menu
            or element.tag == "nav"
            or not hints[idx].isdisjoint(("menu", "nav"))
        ):
            contains_menu.add(parent_idx)
    return wrappers


def flag_boilerplate_elements(page: Page, hints: list[set[str]]) -> list[bool]:
    """Return, for each element, whether it is boilerplate or nested inside boilerplate.

    Known false positives are excluded: a form, layout wrapper or unclosed menu around the whole
    article, and the headline in an article's own header.
    """
    elements = page.elements
    has_headline = [element.tag == "h1" for element in elements]
    has_main = [
        element.tag == "main" or element.attributes.get("role") == "main"
        for element in elements
    ]
    for element in reversed(elements[1:]):
        idx = element.number
        parent_idx = element.parent.number
        has_main[idx] |= has_headline[idx] and is_article(element)
        has_main[parent_idx] |= has_main[idx]
        has_headline[parent_idx] |= has_headline[idx]

    comment_sections = _find_comment_sections(page)
    wrappers = _find_layout_wrappers(page, hints)
    in_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for element in elements[1:]:
        idx = element.number
        parent_idx = element.parent.number
        is_boilerplate = idx in comment_sections or _is_boilerplate(element, hints[idx])
        may_wrap = (
            element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        ) and hints[idx].isdisjoint(HEADER_WORDS)
        wraps_article = (
            has_main[idx] or idx in wrappers or (has_headline[idx] and may_wrap)
        )
        in_content_header = (
            element.parent.tag == "header"
            and not in_boilerplate[element.parent.parent.number]
        )
        is_fallback_headline = (
            element.tag == "h2" and in_content_header and not has_headline[parent_idx]
        )
        is_headline = (element.tag == "h1" or is_fallback_headline) and in_article[
            parent_idx
        ]
        in_boilerplate[idx] = (in_boilerplate[parent_idx] and not is_headline) or (
            is_boilerplate and not wraps_article
        )
        in_article[idx] = in_article[parent_idx] or (
            is_article(element) and not in_boilerplate[idx]
        )
    return in_boilerplate
