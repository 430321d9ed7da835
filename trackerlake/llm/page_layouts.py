"""Generate synthetic labelled pages from common layouts and placeholder text.

Crawled pages can be labelled automatically only if their markup identifies the article. Synthetic pages cover
the other cases: generic containers, tables, ads between paragraphs, and user comments that resemble article text.
The extractor uses no lexical features, so placeholder text works as well as natural language.
"""

import random

from pyspark.sql import DataFrame, SparkSession

# Common start tags for each page component. Any component may also use a plain div.
CONTAINER_TEMPLATES = {
    "article": (
        "article",
        "main",
        'article class="post"',
        'div role="main"',
        'div id="content"',
        'div class="entry-content"',
        'section class="story"',
        "section",
    ),
    "wrapper": (
        "main",
        'div id="page"',
        'div class="content"',
        'div class="with-sidebar"',
        'form id="page"',
    ),
    "header": (
        "header",
        'div id="header"',
        'div class="masthead"',
        'div role="banner"',
    ),
    "menu": (
        "nav",
        'div class="menu"',
        'div class="breadcrumbs"',
        'div role="navigation"',
    ),
    "notice": (
        'div class="cookie-notice"',
        'div role="dialog"',
        'section id="consent"',
        'p class="notice"',
    ),
    "advert": (
        'div class="ad"',
        'aside class="promo"',
        'p class="sponsored"',
        'ins class="advert"',
    ),
    "sidebar": (
        "aside",
        'div id="sidebar"',
        'div class="widget"',
        'section class="related"',
    ),
    "comments": (
        'section id="comments"',
        'div class="comments"',
        'div class="replies"',
    ),
    "comment": (
        'article class="comment"',
        'div class="comment-text"',
        "article",
        "blockquote",
    ),
    "form": ("form", 'form class="newsletter"'),
    "footer": ("footer", 'div id="footer"', 'div role="contentinfo"'),
}
_PLACEHOLDERS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore".split()


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and ``main_text``, deterministically for a given ``seed``."""
    pages = [generate_page(seed * count + n) for n in range(count)]
    return spark.createDataFrame(pages, "html string, main_text string")


def generate_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    builder = _PageBuilder(seed)
    return builder.page(), "\n".join(builder.main_lines)


class _PageBuilder(random.Random):
    """Builds one page from randomly generated components and records its article lines."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_lines: list[str] = []
        self._nameless_share = self.choice((0, 0, 0, 0.3, 1))
        self._clutter = self.choice((0, 0.5, 1, 1, 1, 1))
        self._paragraph_words = self.choice((4, 40, 80, 150))

    def page(self) -> str:
        if self.random() < 0.02:
            return self._links() + self._some(0.3, "menu", "footer")
        if self.random() < 0.05:
            paragraphs = "".join(
                self._main("p", self._paragraph_words)
                for _ in range(self.choice((1, 1, 2, 5)))
            )
            return self._some(0.3, "menu") + paragraphs + self._some(0.3, "footer")
        top_boilerplate = self._some(0.6, "header", "menu", "notice", "advert")
        main_column = self._article() + self._some(0.4, "comments", "form", "advert")
        if self.random() < 0.1:
            teasers = (
                _render_element("article", self._prose(30))
                for _ in range(self.randint(1, 3))
            )
            main_column = _render_element(
                "main",
                main_column
                + _render_element(
                    "section", _render_element("h2", self._text(3)) + "".join(teasers)
                ),
            )
        sidebar = self._some(0.5, "sidebar")
        columns = self.sample(
            [
                (
                    self._frame("wrapper", main_column)
                    if self.random() < 0.3
                    else main_column
                ),
                sidebar,
            ],
            2,
        )
        body = "".join(columns) if self.random() < 0.9 else self._table(*columns)
        body = (
            top_boilerplate
            + body
            + self._some(0.2, "menu", "notice")
            + self._some(0.9, "footer")
        )
        return f"<html><body>{f'<div>{body}</div>' if self.random() < 0.3 else body}</body></html>"

    def _table(self, left: str, right: str) -> str:
        return f"<table><tr><td>{self._links()}<tr><td>{left}<td>{right}<tr><td>&copy; {self._text(8)}</table>"

    def _article(self) -> str:
        start_tag = self._opening("article")
        paragraph_tag = "div" if self.random() < 0.1 else "p"
        parts = (
            [self._main(self.choice(("h1", "h1", "h1", "h2")), 10)]
            if self.random() < 0.9
            else []
        )
        for _ in range(self.choice((1, 2, 4, 8, 14))):
            parts.append(self._main(paragraph_tag, self._paragraph_words))
            if self.random() < 0.25:
                parts.append(self._article_extra())
            if self.random() < 0.15:
                kind = self.choice(
                    ("advert", "advert", "sidebar", "form", "menu", "notice")
                )
                parts.append(self._furniture(kind, named=kind != "menu"))
        parts += [
            self._furniture(kind, named=True)
            for kind in ("comments", "footer")
            if self.random() < 0.15
        ]
        leading_title = (
            parts.pop(0) if parts[0].startswith("<h1") and self.random() < 0.2 else ""
        )
        if len(parts) > 2 and self.random() < 0.2:
            split_index = self.randrange(1, len(parts))
            sections = "".join(parts[1:split_index]), "".join(parts[split_index:])
            parts[1:] = (
                _render_element(self.choice(("div", "section")), section)
                for section in sections
            )
        return leading_title + _render_element(start_tag, "".join(parts))

    def _article_extra(self) -> str:
        template, child_tag, count, max_words = self.choice(
            (
                ("{}", "h2", 1, 8),
                ("{}", "h3", 1, 8),
                ("{}", "pre", 1, 30),
                ("<ul>{}</ul>", "li", 3, 15),
                ("<ol>{}</ol>", "li", 3, 15),
                ("<blockquote>{}</blockquote>", "p", 1, 40),
                ("<figure>{}</figure>", "figcaption", 1, 12),
                ("<section>{}</section>", "p", 2, 60),
                ("<div>{}</div>", "p", 2, 60),
                ("<table><tr>{}</tr></table>", "td", 3, 4),
            )
        )
        return template.format(
            "".join(self._main(child_tag, max_words) for _ in range(count))
        )

    def _main(self, tag: str, max_words: int) -> str:
        self.main_lines.append(self._text(max_words))
        words = self.main_lines[-1].split()
        if self.random() < 0.15:
            num_link_words = self.randint(1, 6)
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        return _render_element(tag, " ".join(words))

    def _some(self, probability: float, *kinds: str) -> str:
        selected_kinds = [
            kind for kind in kinds if self.random() < probability * self._clutter
        ]
        return "".join(
            map(self._furniture, self.sample(selected_kinds, len(selected_kinds)))
        )

    def _furniture(self, kind: str, named: bool = False) -> str:
        start_tag = (
            self.choice(CONTAINER_TEMPLATES[kind])
            if named or kind == "form"
            else self._opening(kind)
        )
        heading = (
            _render_element(self.choice(("h2", "h3", "h4")), self._text(3))
            if self.random() < 0.5
            else ""
        )
        if start_tag.startswith(("p ", "ins ")):
            content = self._text(40)
        elif kind == "menu":
            content = self._links()
        elif kind == "comments":
            comments = (
                self._prose(2) + self._prose(60) for _ in range(self.randint(1, 5))
            )
            content = heading + "".join(
                self._frame("comment", comment) for comment in comments
            )
        elif kind == "sidebar":
            content = heading + self.choice(
                (self._links(), self._prose(60), self._prose(40) + self._links())
            )
        elif kind == "header":
            content = _render_element(
                self.choice(("h1", "div", "p")), self._text(4)
            ) + self.choice(("", self._links()))
        elif kind == "footer":
            content = self.choice(("", self._links())) + self._prose(
                25, self.choice(("", "&copy; "))
            )
        else:
            content = self._prose(30)
        return _render_element(start_tag, content)

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._text(self.choice((2, 8)))}</a>'
            for _ in range(self.randint(2, 6))
        ]
        return self.choice(
            (
                " | ".join(links),
                _render_element(
                    "ul", "".join(_render_element("li", link) for link in links)
                ),
            )
        )

    def _prose(self, max_words: int, prefix: str = "") -> str:
        return _render_element(
            self.choice(("p", "p", "div", "span")), prefix + self._text(max_words)
        )

    def _text(self, max_words: int) -> str:
        words = self.choices(_PLACEHOLDERS, k=self.randint(1, max_words))
        return " ".join(words) + (
            "." if self.random() < (0.8 if max_words > 10 else 0.3) else ""
        )

    def _opening(self, kind: str) -> str:
        return (
            "div"
            if self.random() < self._nameless_share
            else self.choice(CONTAINER_TEMPLATES[kind])
        )

    def _frame(self, kind: str, content: str) -> str:
        return _render_element(self._opening(kind), content)


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"
