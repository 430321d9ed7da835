"""Split an HTML page into leaf text blocks and extract features from each block's ancestors and text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, void elements (no end tag), and elements whose content is not rendered as page text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Tags, roles and class or id keywords that indicate article content, and those that indicate boilerplate.
ARTICLE_LANDMARKS = frozenset({"article", "main"})
ARTICLE_WORDS = ARTICLE_LANDMARKS | {
    "articlebody",
    "content",
    "entry",
    "post",
    "prose",
    "story",
    "text",
}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = BOILERPLATE_TAGS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot gdpr "
    "legal login masthead menubar modal navbar navigation newsletter notice overlay pager pagination popup promo "
    "rail recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags toolbar topbar trending widget".split()
)

# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes like "has-sidebar" or "tag-cookies" describe a state or topic, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with|without)[-_]\S*|\w+-(?:closed|enabled|open)(?!\S))"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """An HTML element, with state inherited from its ancestors and text statistics for its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.parent = parent
        self.is_open = True
        names = (
            " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
            if attributes
            else ""
        )
        names = (
            _MODIFIER_CLASS_PATTERN.sub("", names)
            if names and tag not in ("html", "body")
            else ""
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        self.is_header = "header" in words | {tag}
        self.is_furniture = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            words
        )
        self.is_named_article = self.in_named_article = not ARTICLE_WORDS.isdisjoint(
            words | {tag}
        )
        self.landmark = (
            None
            if ARTICLE_LANDMARKS.isdisjoint({tag, attributes.get("role")})
            else self
        )
        self.unseen = tag in NON_CONTENT_TAGS or "hidden" in attributes
        self.unseen |= tag != "body" and bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self.in_link = tag == "a" and "href" in attributes
        self.tags, self.block, self.container = frozenset(), self, self
        if parent:
            self.unseen |= parent.unseen
            self.in_link |= parent.in_link
            self.in_named_article |= parent.in_named_article
            self.landmark = self.landmark or parent.landmark
            self.tags = parent.tags | {tag} if tag in BLOCK_TAGS else parent.tags
            self.block = self if tag in BLOCK_TAGS else parent.block
            self.container = self if tag in _CONTAINER_TAGS else parent.container
        # These are computed after the whole page has been parsed.
        self.blocks = self.plain_chars = self.link_chars = 0
        self.has_title, self.has_article = tag == "h1", self.landmark is self
        self.in_furniture = self.in_densest = False


@dataclass
class Block:
    """The text between two block boundaries, and the innermost element that encloses all of it."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page's ``blocks``, located relative to the *densest* container (the one with the most non-link text)."""

    def __init__(self, html: str):
        parser = _BlockParser(html)
        self.blocks = parser.blocks
        self._elements = parser.elements
        self._sum_up()
        self._mark_furniture()
        candidates = [block for block in self.blocks if not block.element.in_furniture]

        plain_chars: Counter[Element] = Counter()
        for block in candidates:
            plain_chars[_find_container(block.element)] += (
                len(block.text) - block.link_chars
            )
        self._densest = max(
            plain_chars,
            key=lambda node: plain_chars[node] * _container_weight(node),
            default=self._elements[0],
        )
        # Treat an article element as a single unit, even if one of its sections has most of the text.
        landmark = self._densest.landmark
        content_root = (
            landmark if landmark and landmark.tag == "article" else self._densest
        )
        for element in self._elements:
            element.in_densest = element is content_root or bool(
                element.parent and element.parent.in_densest
            )

        # The title is the first h1 inside the content root, falling back to the last h1 before it.
        self._title = None
        for element in (block.element for block in candidates):
            if element.block.tag == "h1":
                self._title = element.block
            if element.in_densest and (
                element.block is self._title or not content_root.has_title
            ):
                break

    def zone(self, block: Block) -> str:
        """Classify a block into a page zone based on its markup, relative to the densest container."""
        element = block.element
        if element.in_furniture:
            return "furniture"
        if self._densest.landmark:
            if element.landmark is self._densest.landmark:
                return "in_landmark"
            return "other_landmark" if element.landmark else "beside_landmark"
        if self._densest.in_named_article:
            return "in_named" if element.in_named_article else "beside_named"
        return "unmarked"

    def features(self) -> list[list[str]]:
        """Return each block's features: ancestor tags, zone, and shape features of its text and container."""
        title_index = next(
            (
                i
                for i, block in enumerate(self.blocks)
                if block.element.block is self._title
            ),
            0,
        )
        densest_indices = [
            i for i, block in enumerate(self.blocks) if block.element.in_densest
        ] or [0]
        chars_by_tag: Counter[str] = Counter()
        for block in self.blocks[densest_indices[0] : densest_indices[-1] + 1]:
            chars_by_tag[block.element.block.tag] += len(block.text) * (
                not block.element.in_furniture
            )
        dominant_tag = max(chars_by_tag, key=chars_by_tag.get, default=None)

        def extract_features(index: int, block: Block) -> list[str]:
            element, zone = block.element, self.zone(block)
            position = (
                "before"
                if index < densest_indices[0]
                else "after" if index > densest_indices[-1] else "in"
            )
            if zone == "furniture":
                return [zone]
            if element.block is self._title:
                return ["title", f"title_{position}_densest"]
            base_features = [
                zone,
                f"tag={element.block.tag}",
                f"links={round(3 * block.link_chars / len(block.text))}",
                f"container_links={_link_density_bucket(element.container)}",
                f"length={min(len(block.text).bit_length(), 9) // 2}",
                *(["usual_tag"] * (element.block.tag == dominant_tag)),
                *(["directly"] * (_find_container(element) is self._densest)),
                *(["before_title"] * (index < title_index)),
                *(["sentence"] * (block.text[-1] in ".!?。")),
            ]
            return [
                f"{position}_densest",
                *(f"{position}_densest&{feature}" for feature in base_features),
                *(f"under={tag}" for tag in sorted(element.tags - {"html", "body"})),
                *(["copyright"] * ("©" in block.text)),
                zone,
            ]

        return [extract_features(i, block) for i, block in enumerate(self.blocks)]

    def _sum_up(self) -> None:
        for block in self.blocks:
            block.element.blocks += 1
            block.element.link_chars += block.link_chars
            block.element.plain_chars += len(block.text) - block.link_chars
        for element in reversed(self._elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.link_chars += element.link_chars
            element.parent.plain_chars += element.plain_chars
            element.parent.has_title |= element.has_title
            element.parent.has_article |= element.has_article

    def _mark_furniture(self) -> None:
        """Flag every element inside boilerplate such as a menu, sidebar or ad."""
        root, *descendants = self._elements
        for element in descendants:
            parent = element.parent
            # A page-level wrapper can look like boilerplate, e.g. a form or an element named "sidebar-layout".
            has_most_text = (
                element.blocks > 2 and 2 * element.plain_chars > root.plain_chars
            )
            if element.tag == "form":
                wraps_page = element.has_title or element.has_article or has_most_text
            else:
                wraps_page = element.has_title and (
                    element.has_article or has_most_text and not element.is_header
                )
            is_article_title = (
                element.tag == "h1" and parent.in_named_article and parent.is_header
            )
            element.in_furniture = not is_article_title and (
                parent.in_furniture or element.is_furniture and not wraps_page
            )


class _BlockParser(HTMLParser):
    """Collects ``elements`` and ``blocks`` in document order, tolerating missing or unmatched end tags at any depth."""

    def __init__(self, html: str):
        super().__init__()
        self._current = Element("html", {}, None)
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces = []
        self._link_chars = 0
        self._owner = None
        # Treat marked sections as comments, as browsers do; HTMLParser may otherwise raise an error.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<!-["))
        # Flush the remaining input as text, unless the page was truncated inside a tag or a comment.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = {"p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())}
            while (
                self._current.block.tag in tags_to_close
                and self._current.unseen == self._current.block.unseen
            ):
                self.handle_endtag(self._current.block.tag)
            if not self._current.unseen:
                self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._current = Element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # An inline element's end tag does not close block elements opened inside it.
        stops_at_block = (
            tag not in BLOCK_TAGS and not self._current.unseen and "-" not in tag
        )
        while self._open_tags[tag] and not (
            stops_at_block and self._current.tag in BLOCK_TAGS
        ):
            closed, self._current = self._current, self._current.parent
            closed.is_open = False
            self._open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS and not closed.unseen:
                self._end_block()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._pieces.append(data)
        if data and not data.isspace():
            self._owner = self._owner or self._current
            while not self._owner.is_open:
                self._owner = self._owner.parent
            if self._current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def _end_block(self) -> None:
        if self._owner:
            self.blocks.append(
                Block(
                    " ".join("".join(self._pieces).split()),
                    self._link_chars,
                    self._owner,
                )
            )
        self._pieces, self._link_chars, self._owner = [], 0, None


def _container_weight(container: Element) -> int:
    """Return the weight for a container's text length, so that a long comment does not outscore a short article."""
    markup_weight = 8 if container.landmark else 4 if container.in_named_article else 1
    return markup_weight * (8 if container.has_title and container.blocks > 1 else 1)


def _find_container(element: Element) -> Element:
    """Return a block's container, or the enclosing container if the nearest one holds only that block."""
    container = element.container
    is_single_block_wrapper = (
        container.blocks == 1 and container.parent and not container.is_named_article
    )
    return container.parent.container if is_single_block_wrapper else container


def _link_density_bucket(element: Element) -> int:
    return round(
        3 * element.link_chars / max(element.link_chars + element.plain_chars, 1)
    )
