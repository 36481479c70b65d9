"""Parse a web page into a tree of block elements whose leaves are text blocks."""

import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser


class Role(IntEnum):
    """An element's semantic role, inferred from its tag, class, id or ARIA role."""

    NONE = 0
    CONTENT = 1
    ARTICLE = 2
    HEADER = 3
    FORM = 4
    MENU = 5
    FOOTER = 6
    SIDEBAR = 7
    NOTICE = 8
    ADVERT = 9
    COMMENTS = 10


# Keywords that commonly indicate each role in tags and attributes.
ROLE_WORDS = {
    Role.CONTENT: "content entry post story text prose",
    Role.ARTICLE: "article main",
    Role.HEADER: "header masthead topbar logo branding",
    Role.FORM: "form search login signup subscribe newsletter",
    Role.MENU: "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar "
    "tags share sharing social",
    Role.FOOTER: "footer foot contentinfo copyright legal colophon imprint",
    Role.SIDEBAR: "aside sidebar side rail widget complementary related recommended popular "
    "trending teaser",
    Role.NOTICE: "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay "
    "paywall disclaimer",
    Role.ADVERT: "ad ads advert adverts advertisement advertising adsbygoogle banner promo sponsor "
    "sponsored",
    Role.COMMENTS: "comment comments reply replies respond responses discussion",
}
TEXT = "#text"
BLOCK_TAGS = """
    #text body address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul
""".split()
# Elements whose content is not rendered as body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

TAG_TO_ID = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}
_WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_ROLE_SUBSTRING_PATTERN = re.compile("sidebar|footer|cookie|advert|comment(?!ary)")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as has-sidebar or tag-social describe the page, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass
class PageTree:
    """Nodes in document order, root first. Only text nodes have text and a link character count."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[int] = field(default_factory=list)
    roles: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(
        self, parent: int, tag: str, role: int = 0, text: str = "", linked: int = 0
    ) -> int:
        self.depths.append(self.depths[parent] + 1 if self.depths else 0)
        self.parents.append(parent)
        self.tags.append(TAG_TO_ID[tag])
        self.roles.append(role)
        self.texts.append(text)
        self.linked.append(min(linked, len(text)))
        return len(self.parents) - 1


def parse_page(html: str) -> PageTree:
    """Parse any string as HTML, decoding character references and collapsing whitespace.

    Scripts, styles, form controls and hidden elements are skipped. Missing end tags are inferred,
    and unmatched ones are ignored. A single ``<br>`` is whitespace; two in a row end a text block.
    """
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.tree


@lru_cache(maxsize=1 << 14)
def role_of(names: str) -> int:
    """Return the most specific role matched by keywords in a tag's name and attributes."""
    names = _MODIFIER_CLASS_PATTERN.sub("", names)
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", names) + _ROLE_SUBSTRING_PATTERN.findall(
        names
    )
    return int(max((_WORD_TO_ROLE.get(word.lower(), 0) for word in words), default=0))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tree = PageTree()
        # Stack of open elements as (tag, block node holding its text). The node is None if skipped.
        self._open: list[tuple[str, int | None]] = [("", self.tree.add(0, "body"))]
        self._open_counts: dict[str, int] = {}
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "hr" or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
                self._after_break = True
            return
        is_block = tag in TAG_TO_ID
        if is_block and self._open[-1][0] not in _SKIPPED_TAGS:
            self.handle_endtag("p")
            self._end_siblings(_IMPLIED_END_TAGS.get(tag, ()))
        elif tag == "a":
            self.handle_endtag("a")
        node, attr_map = self._open[-1][1], dict(attrs)
        if (
            tag in _SKIPPED_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
        ):
            node = None
        elif node is not None and (is_block or attr_map):
            names = filter(None, map(attr_map.get, ("class", "id", "role", "itemprop")))
            role = role_of(" ".join([tag, *names]))
            if is_block or role == Role.ADVERT:
                self.end_block()
                node = self.tree.add(node, tag if is_block else "div", role)
        self._open.append((tag, node))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._open_counts.get(tag) else tag
        while closed_tag != tag:
            closed_tag, node = self._open[-1]
            if node not in (None, self._open[-2][1]):
                self.end_block()
            self._open.pop()
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._open_counts.get("a"):
                self._linked += len(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse a marked section as a bogus comment.

        HTML has no marked sections, and some versions of the base class fail on malformed ones.
        """
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        node = self._open[-1][1]
        if self._pieces and node is not None:
            if text := " ".join("".join(self._pieces).split()):
                self.tree.add(node, TEXT, text=text, linked=self._linked)
            self._pieces, self._linked = [], 0

    def _end_siblings(self, tags) -> None:
        while (
            tags
            and (node := self._open[-1][1])
            and BLOCK_TAGS[self.tree.tags[node]] in tags
        ):
            self.handle_endtag(BLOCK_TAGS[self.tree.tags[node]])
