"""Convert an HTML page to lines of text, one per block, using a streaming parser."""

import re
from collections import Counter
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Paragraph-level blocks form part of a text; container blocks can hold an entire text.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header html main menu nav"
    " section table tbody td tfoot th thead tr".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
ROOT_TAGS = {"html", "body"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as readable text.
NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# Maps a start tag to the elements it implicitly closes when one is the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Semantic tags and ARIA roles that mark a block as boilerplate rather than main content.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog menu navigation".split()
)
# Words in a class or id that suggest boilerplate. These are only hints.
BOILERPLATE_HINT_WORDS = set(
    "ad ads advert advertisement advertising adverts alert anzeige banner breadcrumb breadcrumbs"
    " comentario comentarios comment commentaire commentaires comments consent cookie cookies"
    " copyright disclaimer disqus foot footer gdpr header kommentar kommentare masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo publicidad recommended"
    " related replies reply share sharing sidebar signup social sponsor sponsored subscribe teaser"
    " toolbar topbar werbung widget".split()
)
# Layout words are ignored when matching hints. A leading qualifier word marks a name as merely
# descriptive, as in "has-sidebar".
LAYOUT_WORDS = set(
    "area articles bar block body bottom box buttons container content inner item left links list"
    " posts right section slot stories text thread top unit wrap wrapper".split()
)
QUALIFIER_WORDS = {"category", "has", "is", "no", "tag", "with"}
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: Python refuses to parse integers with thousands
# of digits, and none of those is a valid code point anyway.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element, with its line range and its count of non-link characters (``plain``).

    ``furniture`` is true if its own or an ancestor's markup identifies it as boilerplate. ``hint``
    is the nearest element (self or ancestor) whose class or id suggests boilerplate. ``zone`` is
    the nearest one that separates its lines from the surrounding lines.
    """

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", first: int):
        self.tag = tag
        self.kind = attrs.get("class")
        self.parent = parent
        self.first = self.last = first
        self.plain, self.holds = 0, set()
        can_be_boilerplate = (
            tag in BLOCK_TAGS and tag not in ROOT_TAGS and tag != "main"
        )
        has_boilerplate_role = attrs.get("role") in BOILERPLATE_ROLES
        self.furniture = can_be_boilerplate and (
            tag in BOILERPLATE_TAGS or has_boilerplate_role
        )
        has_hint = (
            can_be_boilerplate
            and attrs
            and tag not in HEADING_TAGS
            and _has_boilerplate_hint(attrs)
        )
        self.hint = self if has_hint else None

        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = self if tag in CONTAINER_TAGS else parent.container
        self.zone = (
            self
            if tag in CONTAINER_TAGS or self.furniture or self.hint
            else parent.zone
        )
        self.article = self if tag == "article" else parent and parent.article
        self.depth = (parent.depth if parent else 0) + (tag in ("div", "article"))
        hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(
            attrs.get("style") or ""
        )
        self.unseen = (
            tag in NON_TEXT_TAGS
            or hidden
            and tag not in ROOT_TAGS
            or parent
            and parent.unseen
        )
        self.in_link = tag == "a" and "href" in attrs or bool(parent and parent.in_link)

    def encloses(self, other: "Element") -> bool:
        return self.first <= other.first and other.last <= self.last


class Line:
    """A block's text, its non-link character count, and the tag count since the previous line."""

    def __init__(
        self, number: int, text: str, n_plain: int, n_tags: int, block: Element
    ):
        self.number = number
        self.text = text
        self.plain = n_plain
        self.tags = n_tags
        self.block = block


class HTMLLineParser(HTMLParser):
    """Parse a page into lines, closing elements as leniently as a browser does."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element("html", {}, None, 0)
        self.elements = []
        self.open = Counter()
        self.lines = []
        self.parts, self.linked, self.tags = [], 0, 0

    def read(self, html: str) -> list[Line]:
        self.feed(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
        # The remaining buffer holds either text, which is flushed, or truncated markup.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_line()
        while self.current.parent:
            self._leave()
        self.current.last = len(self.lines)
        for element in self.elements:
            if (element.furniture or element.hint) and _wraps_content(
                element, self.current
            ):
                element.furniture, element.hint = False, None
            element.furniture |= element.parent.furniture
            element.hint = element.hint or element.parent.hint
        return self.lines

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self.current.unseen:
            self._end_line()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (block := self.current.block).parent and (
                block.tag == "p" or block.tag in tags_to_close
            ):
                self._close(block)
        self.tags += 1
        if tag in VOID_TAGS:
            if tag == "br":
                self.parts.append(" ")
            return
        self.current = Element(tag, dict(attrs), self.current, len(self.lines))
        self.elements.append(self.current)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if not self.open[tag]:
            if tag in ("p", "br"):
                self.parts.append(" ")
            return
        # An inline end tag cannot close a block that was opened inside its element.
        element = self.current
        closes_blocks = tag in BLOCK_TAGS or tag in NON_TEXT_TAGS
        while element.tag != tag and (closes_blocks or element.tag not in BLOCK_TAGS):
            element = element.parent
        if element.tag == tag:
            self._close(element)
        elif tag == "a":
            self.current.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) * self.current.in_link

    def _close(self, element: Element) -> None:
        while self.current is not element.parent:
            if self.current.tag in BLOCK_TAGS and not self.current.parent.unseen:
                self._end_line()
            self._leave()

    def _leave(self) -> None:
        element = self.current
        parent = self.current.parent
        element.last, self.current = len(self.lines), parent
        self.open[element.tag] -= 1
        parent.plain += element.plain
        parent.holds |= element.holds
        if element.tag in BLOCK_TAGS:
            parent.holds.add(element.tag)

    def _end_line(self) -> None:
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            n_plain = max(len(text) - self.linked, 0)
            block = self.current.block
            self.lines.append(Line(len(self.lines), text, n_plain, self.tags, block))
            block.plain += n_plain
            self.tags = 0
        self.parts, self.linked = [], 0


def _has_boilerplate_hint(attrs: dict[str, str | None]) -> bool:
    """Return whether a class or id suggests boilerplate, based on its last non-layout word.

    For example, "cookie-notice" matches but "share-price" does not.
    """
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = [word.lower() for word in NAME_TOKEN_PATTERN.findall(name)]
        words = [word for word in words if word not in LAYOUT_WORDS]
        if (
            words
            and words[-1] in BOILERPLATE_HINT_WORDS
            and words[0] not in QUALIFIER_WORDS
        ):
            return True
    return False


def _wraps_content(element: Element, root: Element) -> bool:
    """Return whether an element contains the article or its title despite boilerplate markup."""
    if "main" in element.holds:
        return True
    if element.tag == "header":
        return bool(element.article and element.holds & HEADING_TAGS)
    has_article = {"h1", "p"} <= element.holds and element.last - element.first > 3
    if element.tag == "form":
        heading_ok = bool(element.holds & HEADING_TAGS) or not root.holds & HEADING_TAGS
        return (
            has_article
            or heading_ok
            and 2 * element.plain > root.plain
            and not element.article
        )
    return not element.furniture and (
        has_article or bool(element.article) and "h1" in element.holds
    )
