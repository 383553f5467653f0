"""Split an HTML page into text blocks, each annotated with its location in the DOM.

Malformed markup is handled roughly as in a browser: unmatched end tags are ignored, an element is
closed with its parent, and a paragraph or list item is implicitly closed by the next one.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Page regions, as indicated by the markup. FURNITURE is the boilerplate around an article.
FURNITURE, FORM, UNDECLARED, MAIN, ARTICLE, ARTICLE_HEADER = range(6)

# HTML tags by category, and the role and class keywords that indicate boilerplate.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "p": _BLOCK_TAGS,
}
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply search share sidebar
    social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes containing these words are modifiers and do not identify the element, e.g. has-sidebar.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item.

    Attributes:
        text: the content, with HTML entities decoded and whitespace collapsed; never empty.
        slot: a hash of the enclosing path of tags and classes, stable across processes.
        is_links: whether nearly all of the text is link text.
    """

    text: str
    tag: str
    slot: int
    region: int
    is_links: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    slot: int
    region: int
    is_shown: bool


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract identifying keywords from an element's role, class and id attributes."""
    names = f"{attributes.get('role', '')} {attributes.get('class', '')}".split()
    if tag not in HEADINGS and "id" in attributes:
        names.append(attributes["id"])
    if tag in ("html", "body"):
        return set()
    if tag in ("main", "article"):
        return set(map(str.lower, names))
    word_sets = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    return set().union(
        *(words for words in word_sets if words.isdisjoint(_MODIFIER_WORDS))
    )


def _classify_region(tag: str, attributes: dict[str, str], parent_region: int) -> int:
    words = _extract_name_words(tag, attributes) if attributes else ()
    if "main" in (tag, attributes.get("role")):
        return max(parent_region, MAIN)
    if (
        parent_region == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if tag == "header" or "header" in words:
        is_article_header = parent_region >= MAIN or not _ARTICLE_WORDS.isdisjoint(
            words
        )
        return ARTICLE_HEADER if is_article_header else FURNITURE
    return FORM if tag == "form" else parent_region


class _BlockParser:
    """Parser that tracks a page's stack of open elements and the block being built."""

    def __init__(self):
        self.blocks = []
        self._open = [_Element("", "", 0, UNDECLARED, True)]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def add_text(self, source: str) -> None:
        if self._open[-1].is_shown:
            self._parts.append(html.unescape(source))
            if self._open_tags["a"]:
                self._linked += sum(map(str.isalnum, self._parts[-1]))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            _, tag, path_hash, region, _ = self._open[-1]
            is_mostly_links = self._linked > 0 and self._linked >= 0.8 * sum(
                map(str.isalnum, text)
            )
            self.blocks.append(Block(text, tag, path_hash, region, is_mostly_links))
        self._parts, self._linked = [], 0

    def start(self, tag: str, source: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.end(self._open[-1].block_tag)
        if tag in _VOID_TAGS or source.endswith((" /", '"/')) or source == "/":
            self._parts.append(" " if tag == "br" else "")
            return

        parent = self._open[-1]
        # Inside code blocks, classes such as "comment" are only for syntax highlighting.
        skip_attributes = (
            not source or self._open_tags["pre"] or self._open_tags["code"]
        )
        attributes = {} if skip_attributes else _parse_attributes(source)
        region = _classify_region(tag, attributes, parent.region)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_shown = parent.is_shown and not is_hidden
        if is_block:
            classes = " ".join(_NAME_WORD_PATTERN.findall(attributes.get("class", "")))
            path_hash = (
                xxh3_64_intdigest(f"{parent.slot} {tag} {region} {classes}".encode())
                >> 1
            )
            self._open.append(_Element(tag, tag, path_hash, region, is_shown))
        else:
            is_shown = is_shown and region >= parent.region
            self._open.append(
                _Element(tag, parent.block_tag, parent.slot, parent.region, is_shown)
            )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1


def extract_blocks(page: str) -> list[Block]:
    """Return a page's visible text blocks in order, excluding scripts, styles and the title."""
    parser = _BlockParser()
    leading_text, *fields = _MARKUP_PATTERN.split(page)
    parser.add_text(leading_text)
    for _, slash, tag, attributes, text in zip(
        *[iter(fields)] * (_MARKUP_PATTERN.groups + 1)
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks
