"""Parse an HTML page into blocks of visible text and classify each block by its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Content ranks derived from markup, lowest first. FURNITURE is boilerplate. WRAPPED is an article nested in
# boilerplate, which is treated as a user comment unless the page has no other content.
FURNITURE, WRAPPED, UNMARKED, MAIN, ARTICLE = range(5)

# Elements whose content is raw text and is never displayed.
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{16,};?")

# HTML element categories: void, block-level, non-text and heading.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disqus foot footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe topbar
    widget""".split()
)

# Keywords that distinguish an article header, such as post-header, from the site header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Classes that describe a layout or a topic rather than the element itself, such as has-sidebar or tag-cookies.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)


class Blocks(NamedTuple):
    """A page's text blocks in document order.

    `standings` holds each block's content rank. A container is identified by its path of tags and classes
    from the root, so siblings with the same tag and class share one. `parents` maps each container to its
    parent; container 0 is the root. `headline` is the index of the first h1 block, or -1 if there is none.
    """

    texts: list[str]
    standings: list[int]
    containers: list[int]
    parents: list[int]
    headline: int


class _Element(NamedTuple):
    tag: str
    container: int
    standing: int
    is_unseen: bool
    heading_standing: int


def _classify_element(tag: str, attributes: dict[str, str], parent_rank: int) -> int:
    if tag in ("html", "body"):
        return parent_rank
    role = attributes.get("role")
    if "main" in (tag, role):
        return max(parent_rank, MAIN)
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    keywords = (
        re.findall("[a-z]+", _IGNORED_CLASS_PATTERN.sub("", class_and_id))
        if attributes
        else ()
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    if "article" in (tag, role) or attributes.get("itemprop") == "articlebody":
        return WRAPPED if is_boilerplate or parent_rank < UNMARKED else ARTICLE
    if is_boilerplate:
        return FURNITURE
    return (
        FURNITURE
        if "header" in keywords
        and parent_rank < MAIN
        and _ARTICLE_KEYWORDS.isdisjoint(keywords)
        else parent_rank
    )


class _BlockParser:
    """HTML parser that tracks element nesting and, like a browser, tolerates missing and unmatched end tags."""

    def __init__(self):
        self._stack = [_Element("", 0, UNMARKED, False, UNMARKED)]
        self._open = Counter()
        self._paths, self._parents = {}, [0]
        self._texts = []
        self._standings = []
        self._containers = []
        self._headline = -1
        self._pieces, self._linked = [], 0

    def read(self, html: str) -> Blocks:
        leading_text, *tokens = _MARKUP_PATTERN.split(html)
        self._add_text(leading_text)
        for closing_slash, tag, raw_attributes, text in zip(
            tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            if text:
                self._add_text(text)
        self._end_block()
        return Blocks(
            self._texts,
            self._standings,
            self._containers,
            self._parents,
            self._headline,
        )

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#xFFFD;", text))
                if "&" in text
                else text
            )
            if self._open["a"]:
                self._linked += len(" ".join(self._pieces[-1].split()))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open["p"]:
                self._close("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            self._stack.append(self._element(tag, raw_attributes))
            self._open[tag] += 1

    def _element(self, tag: str, raw_attributes: str) -> _Element:
        parent = self._stack[-1]
        attributes = (
            {
                name: "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
            }
            if raw_attributes
            else {}
        )
        rank = _classify_element(
            tag,
            attributes,
            parent.heading_standing if tag in _HEADING_TAGS else parent.standing,
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        skip_text = parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
        container = parent.container
        if tag in _BLOCK_TAGS:
            container = self._paths.setdefault(
                (container, tag, attributes.get("class")), len(self._parents)
            )
            if container == len(self._parents):
                self._parents.append(parent.container)
        elif rank < parent.standing:
            skip_text, rank = True, parent.standing
        # An article's own header is boilerplate, except for its headings.
        inherits_heading_rank = rank == parent.standing or (
            tag == "header" and parent.standing >= MAIN
        )
        return _Element(
            tag,
            container,
            rank,
            skip_text,
            parent.heading_standing if inherits_heading_rank else rank,
        )

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1].tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                return
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._stack[-1]
        if text:
            is_menu = element.standing in (
                UNMARKED,
                MAIN,
            ) and 3 * self._linked >= 2 * len(text)
            self._standings.append(FURNITURE if is_menu else element.standing)
            if (
                self._headline < 0
                and self._open["h1"]
                and self._standings[-1] >= UNMARKED
            ):
                self._headline = len(self._texts)
            self._texts.append(text)
            self._containers.append(self._parents[element.container])
        self._pieces, self._linked = [], 0


def parse_blocks(html: str) -> Blocks:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace, including `<br>`."""
    return _BlockParser().read(html)
