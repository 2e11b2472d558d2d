"""Parse a web page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements that are skipped because their content is not body text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, and keywords in a class, id or role, that identify boilerplate around the article.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Elements with the same tags and classes from the root share a ``path``."""

    tag: str
    parent: "Element | None"
    path: int
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False


@dataclass(frozen=True, slots=True)
class TextBlock:
    """A run of text directly inside an element, with whitespace collapsed to single spaces."""

    element: Element
    text: str
    linked_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements and text blocks in document order, tolerating malformed HTML."""
    parser = _BlockParser()
    # HTMLParser fails on marked sections, so rewrite them to parse as comments, as browsers do.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", None, 0)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._parts: list[str] = []
        self._in_link, self._linked_chars = False, 0
        self._skipped_tag, self._skipped_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped_depth:
            self._skipped_depth += tag == self._skipped_tag
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, dict(attrs))
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _SKIPPED_TAGS or tag not in _VOID_TAGS and _is_hidden(dict(attrs)):
            self._skipped_tag, self._skipped_depth = tag, 1
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipped_depth:
            self._skipped_depth -= tag == self._skipped_tag
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
            target_depth = self._open[tag] - 1
            while self._open[tag] > max(target_depth, 0):
                self._leave()
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._skipped_depth:
            self._parts.append(data)
            self._linked_chars += len(data.strip()) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._current, text, min(self._linked_chars, len(text)))
            )
        self._parts, self._linked_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        path_key = (
            parent.path,
            tag,
            *_NAME_TOKEN_PATTERN.findall(attributes.get("class") or ""),
        )
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        self._current = Element(
            tag,
            parent,
            self._paths.setdefault(path_key, len(self._paths) + 1),
            _is_hidden(attributes)
            or _is_boilerplate(tag, attributes, parent.in_article),
            is_article,
            is_article or parent.in_article,
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> None:
        self._open[self._current.tag] -= 1
        self._current = self._current.parent


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate.

    Ignores modifiers such as ``has-sidebar``, which describe a wrapper, and the ``header`` marker
    inside an article, whose header contains the title.
    """
    if tag in ("html", "body", "main"):
        return False
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    filtered = " ".join(
        name for name in names if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    markers = {
        word.lower() for word in _NAME_TOKEN_PATTERN.findall(filtered)
    } & _BOILERPLATE_KEYWORDS
    markers |= {tag} & _BOILERPLATE_TAGS
    return bool(markers - {"header"} if in_article else markers)
