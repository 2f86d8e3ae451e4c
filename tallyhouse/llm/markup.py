"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML elements grouped by display type.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup html legend "
    "main menu nav ol search section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share sidebar "
    "social subscribe widget".split()
)
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with)[-_]\S*|\S*[-_](?:closed|disabled|enabled|open)(?!\S))"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+(?![a-z])|[0-9][a-z0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches comments, raw text elements, tags and declarations. If unclosed, each extends to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (?P<raw>script|style|textarea|title) (?=[\s>]) .*? (?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<tag>/?[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")


class Subtree(NamedTuple):
    """An element spanning text blocks ``[first, stop)`` of its page. The hash excludes HTML attributes."""

    hash: int
    tag: str
    role: str | None
    first: int
    stop: int


@dataclass
class Page:
    """A parsed page: text blocks in document order, a link-only flag per block, and subtrees in post-order."""

    blocks: list[str] = field(default_factory=list)
    is_links: list[bool] = field(default_factory=list)
    subtrees: list[Subtree] = field(default_factory=list)


def _classify_element(
    tag: str, raw_attributes: str, in_running_text: bool
) -> str | None:
    """Classify an element by its tag and attributes as 'unseen', 'main', 'frame', 'header', 'article' or None.

    Some names describe an element's content rather than its purpose. A heading's id repeats its text, so it is ignored.
    In running text or a code listing, names like 'comment' or 'related' mark real content, so only ad keywords apply.
    """
    attributes, name_tokens = {}, ()
    if (
        raw_attributes
        and tag not in ("html", "body")
        and _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attributes)
    ):
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return "unseen"
        relevant_attributes = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        names = _STATE_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(name, "") for name in relevant_attributes)
        )
        name_tokens = set(map(str.lower, _NAME_TOKEN_PATTERN.findall(names)))
    if tag in _NON_TEXT_TAGS:
        return "unseen"
    if "main" in (tag, attributes.get("role")):
        return "main"
    if tag in _BOILERPLATE_TAGS or not (
        _AD_KEYWORDS if in_running_text else _BOILERPLATE_KEYWORDS
    ).isdisjoint(name_tokens):
        return "frame" if tag in _BLOCK_TAGS else "unseen"
    if tag == "header" or "header" in name_tokens:
        return "header"
    return "article" if tag == "article" else None


class _PageBuilder:
    """Builds a Page in linear time at any nesting depth, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.page = Page()
        self._open: list[tuple[str, str | None, int, list[str]]] = [("", None, 0, [])]
        self._open_tags = defaultdict(int)
        self._text: list[str] = []
        self._unseen = 0
        self._in_link = False
        self._has_own_words = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr") and not self._unseen:
                self._end_block()
            return
        role = _classify_element(
            tag,
            attributes,
            tag not in _BLOCK_TAGS
            and (self._has_own_words or self._open_tags["pre"] > 0),
        )
        self._in_link |= tag == "a"
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
        elif role != "unseen" and not self._open_tags[tag]:
            return
        self._open.append((tag, role, len(self.page.blocks), [tag]))
        self._open_tags[tag] += 1
        self._unseen += role == "unseen"

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._end_element()

    def text(self, raw_text: str) -> None:
        if not self._unseen:
            # Replace overlong numeric character references, which can exceed Python's int conversion digit limit.
            text = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#65533", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._text.append(text)
            self._has_own_words |= not self._in_link and any(map(str.isalnum, text))

    def finish(self) -> Page:
        self._end_block()
        while len(self._open) > 1:
            self._end_element()
        return self.page

    def _end_block(self) -> None:
        if not self._text:
            return
        block = "".join(self._text).strip()
        if "  " in block or not block.isprintable():
            block = " ".join(block.split())
        if block:
            self.page.blocks.append(block)
            self.page.is_links.append(
                not self._has_own_words and any(map(str.isalnum, block))
            )
            self._open[-1][3].append(block)
        self._text, self._has_own_words = [], False

    def _end_element(self) -> None:
        tag, role, first_block, content = self._open.pop()
        self._open_tags[tag] -= 1
        self._unseen -= role == "unseen"
        if tag in _BLOCK_TAGS and len(self.page.blocks) > first_block:
            digest = xxhash.xxh3_64_intdigest("\n".join(content).encode()) >> 1
            self.page.subtrees.append(
                Subtree(digest, tag, role, first_block, len(self.page.blocks))
            )
            self._open[-1][3].append(str(digest))


def parse_page(html: str) -> Page:
    """Parse an HTML page, decoding character references and collapsing whitespace within each block."""
    builder = _PageBuilder()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    return builder.finish()
