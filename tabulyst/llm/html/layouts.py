"""Generate labelled training pages from an unlabelled crawl.

Pages with an ``article`` element can be labelled automatically, but a model trained only on those
would overfit to that tag. The words of each sampled page are therefore also rendered into synthetic
layouts with a known article position, using semantic tags, semantic class names, or neither.
"""

from __future__ import annotations

import math
import random
import re
from html import escape
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tabulyst.functions.columns import col
from tabulyst.llm.frames import bounded_sample
from tabulyst.llm.html.dom import LABEL_ATTRIBUTE, LABELLED, Nodes
from tabulyst.llm.html.features import in_furniture, own_text_lengths
from tabulyst.llm.texts import text_or_empty
from tabulyst.support.parallel import get_parallelism
from tabulyst.support.storage import checkpoint

ARTICLE_TAG = re.compile(r"<article(?=[\s>])", re.IGNORECASE)
MIN_ARTICLE_SHARE = 0.6

# Tags and class names commonly used for each page region.
REGIONS = {
    "article": (
        ("article", "article", "main"),
        ("post", "entry", "story", "content", "article"),
    ),
    "body": (("div", "section"), ("entry-content", "article-body", "text", "inner")),
    "title": (("header",), ("entry-header", "title")),
    "column": (("main", "div"), ("main", "content", "primary", "column")),
    "wrapper": (
        ("div",),
        ("page", "wrapper", "container", "site-content", "with-sidebar"),
    ),
    "header": (("header",), ("header", "masthead", "site-header", "top")),
    "menu": (("nav",), ("menu", "navbar", "breadcrumbs", "links")),
    "sidebar": (("aside",), ("sidebar", "widget", "related", "secondary")),
    "footer": (("footer",), ("footer", "site-footer", "copyright", "bottom")),
    "notice": (("div", "dialog"), ("cookie-notice", "alert", "consent", "banner")),
    "advert": (("div", "aside"), ("ad", "advert", "promo", "sponsored", "share")),
    "comments": (
        ("section", "div"),
        ("comments", "comment-list", "discussion", "responses"),
    ),
    "comment": (("article", "div", "li"), ("comment", "reply", "comment-body", "item")),
}


def labelled_pages(
    pages: DataFrame,
    max_pages: int = 200,
    num_layouts: int = 1600,
    id_column: str = "page_id",
    html: str = "html",
    seed: int = 0,
) -> DataFrame:
    """Generate about ``num_layouts`` training ``html`` pages from up to ``max_pages`` random pages.

    Sampled pages whose only ``article`` element holds most of their prose are also labelled and
    included.
    """
    html_df = pages.select(
        col(id_column).alias("id"), text_or_empty(html).alias("html")
    )
    sample_df = checkpoint(bounded_sample(html_df, "id", max_pages, seed))
    layouts_per_page = math.ceil(num_layouts / max(sample_df.count(), 1))

    def generate_layouts(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = escape(" ".join(Nodes.parse([row["html"]]).texts)).split() or [
                "text"
            ]
            rng = random.Random(f"{seed}:{row['id']}")
            layouts = [
                _SyntheticLayout(words, rng).page() for _ in range(layouts_per_page)
            ]
            yield pa.record_batch(
                {"html": pa.array(layouts + _auto_label_page(row["html"]), pa.string())}
            )

    utf8_df = sample_df.withColumn("html", make_valid_utf8("html"))
    return utf8_df.repartition(get_parallelism(pages.sparkSession)).mapInArrow(
        generate_layouts, "html string"
    )


def _auto_label_page(page: str) -> list[str]:
    labelled_html, num_articles = ARTICLE_TAG.subn(f"<article {LABEL_ATTRIBUTE}", page)
    nodes = Nodes.parse([labelled_html])
    prose_chars = (own_text_lengths(nodes) - nodes.link_chars) * ~in_furniture(nodes)
    article_chars = nodes.below(prose_chars)[nodes.has(LABELLED)].sum()
    return (
        [labelled_html]
        if num_articles == 1 and article_chars > MIN_ARTICLE_SHARE * prose_chars.sum()
        else []
    )


class _SyntheticLayout:
    """Generator for a random page whose regions use semantic tags, class names, both or neither."""

    def __init__(self, words: list[str], rng: random.Random):
        self.supply, self.rng = cycle(words), rng
        self.tag_chance = rng.choice((0, 0, 0.6, 1))
        self.name_chance = rng.choice((0, 0.6, 1))

    def page(self) -> str:
        if self.chance(0.08):
            return self.article()
        menus = self.some(0.8, self.menu) + self.some(0.2, self.menu)
        header = self.some(0.7, lambda: self.header(menus)) or menus
        extras = self.some(0.25, self.sidebar) + self.some(0.5, self.comments)
        column = (
            self.some(0.3, self.advert)
            + self.article()
            + extras
            + self.some(0.2, self.form)
        )
        columns = [self.perhaps_in(0.5, "column", column), self.some(0.6, self.sidebar)]
        self.rng.shuffle(columns)
        if self.chance(0.08):
            columns = [
                "<table><tr><td>",
                "</td><td>".join(columns),
                "</td></tr></table>",
            ]
        body = self.perhaps_in(0.4, "wrapper", "".join(columns))
        parts = [
            header,
            body,
            self.some(0.2, self.advert),
            self.some(0.85, self.footer),
        ]
        parts.insert(self.rng.choice((0, 1, 4)), self.some(0.4, self.notice))
        return self.perhaps_in(0.3, "wrapper", "".join(parts))

    def article(self) -> str:
        # A missing article is only detectable when every region has a semantic tag and class name.
        if self.tag_chance == self.name_chance == 1 and self.chance(0.1):
            return ""
        tag = self.rng.choice(("p",) * 8 + ("div", "br"))
        if self.chance(0.1):
            return self.loose_article()
        if tag == "br":
            body = self.main("div", self.loose_text())
        else:
            sections = (
                self.section(tag) for _ in range(self.rng.choice((1, 1, 1, 2, 3, 4)))
            )
            wrap_sections = self.chance(0.4)
            body = "".join(
                self.perhaps_in(wrap_sections, "body", section) for section in sections
            )
        title = self.main(
            self.rng.choice(("h1",) * 6 + ("h2", "div")), self.words(1, 14)
        )
        header = self.some(0.85, lambda: self.perhaps_in(0.3, "title", title))
        footer = self.some(0.1, self.menu) + self.some(0.1, self.comments)
        return self.perhaps_in(0.88, "article", header + body + footer)

    def loose_article(self) -> str:
        tag = self.rng.choice(("h1", "h2", "b"))
        content = f"<{tag}>{self.words(1, 14)}</{tag}>{self.loose_text()}"
        return self.region("article", content, LABEL_ATTRIBUTE)

    def loose_text(self) -> str:
        return self.several(1, 9, lambda: f"{self.prose()}<br><br>")

    def section(self, tag: str) -> str:
        """Generate a section of paragraphs, any or all of which may be replaced by other blocks."""
        block_generators = (
            lambda: self.main(self.rng.choice(("h2", "h3")), self.words(1, 9)),
            lambda: self.main(
                "blockquote", self.rng.choice(("<p>", "")) + self.prose()
            ),
            lambda: self.main(
                "ul", self.several(1, 7, lambda: f"<li>{self.prose(max_item_words)}")
            ),
            lambda: self.main("table", self.several(1, 5, self.table_row)),
        )
        advert_generators = (
            lambda: self.region("advert", self.link(12)),
            lambda: f'<div class="ad"><p>{self.prose(40)}</p></div>',
        )
        max_item_words = self.rng.choice((20, 120))
        non_paragraph_prob = self.rng.choice((0, 0.15, 0.5))
        wrap_blocks = self.chance(0.2)

        def generate_block() -> str:
            content = self.some(
                non_paragraph_prob, self.rng.choice(block_generators)
            ) or self.main(tag, self.prose())
            advert = self.some(0.05, self.rng.choice(advert_generators))
            return self.perhaps_in(wrap_blocks, "body", content) + advert

        return self.several(1, 14, generate_block)

    def table_row(self) -> str:
        return "<tr>" + self.several(2, 4, lambda: f"<td>{self.words(1, 5)}")

    def header(self, menus: str) -> str:
        tag = self.rng.choice(("h1", "h2", "div", "div", "p"))
        site_name = (
            f"<{tag}>{self.link(4) if self.chance(0.6) else self.words(1, 5)}</{tag}>"
        )
        return self.region(
            "header", site_name + self.some(0.3, lambda: self.blurb(12)) + menus
        )

    def menu(self) -> str:
        if self.chance(0.3):
            return self.region("menu", self.several(2, 9, lambda: self.link(3) + " | "))
        return self.region("menu", self.link_list(3))

    def sidebar(self) -> str:
        heading = self.some(0.7, lambda: f"<h3>{self.words(1, 4)}</h3>")
        teasers = self.several(
            1, 4, lambda: f"<div><h4>{self.link(9)}</h4>{self.blurb(25)}</div>"
        )
        listing = (
            teasers
            if self.chance(0.25)
            else self.some(0.85, lambda: self.link_list(10))
        )
        return self.region(
            "sidebar", heading + self.some(0.5, lambda: self.blurb(60)) + listing
        )

    def footer(self) -> str:
        links = self.some(0.4, self.menu) or self.some(0.3, lambda: self.link(3))
        return self.region("footer", links + self.blurb(35))

    def notice(self) -> str:
        button = self.rng.choice(
            (f"<button>{self.words(1, 3)}</button>", self.link(3), "")
        )
        return self.region("notice", self.blurb(45) + button)

    def advert(self) -> str:
        return self.region(
            "advert", self.link(12) if self.chance(0.4) else self.blurb(30)
        )

    def form(self) -> str:
        return (
            f"<form>{self.blurb(20)}<input><button>{self.words(1, 3)}</button></form>"
        )

    def comments(self) -> str:
        byline = self.rng.choice(
            ("<div>{}</div>", "<b>{}</b>", "<a>{}</a>", "<h4>{}</h4>", "")
        )
        heading = self.some(0.7, lambda: f"<h3>{self.words(1, 3)}</h3>")

        def generate_comment() -> str:
            body = f"<p>{self.words(4, 110)}</p>"
            return self.region("comment", byline.format(self.words(1, 4)) + body)

        content = (
            heading + self.several(1, 8, generate_comment) + self.some(0.3, self.form)
        )
        return self.region("comments", content)

    def region(self, kind: str, content: str, attributes: str = "") -> str:
        tags, class_names = REGIONS[kind]
        tag = self.rng.choice(tags) if self.chance(self.tag_chance) else "div"
        class_name = (
            self.rng.choice(class_names) if self.chance(self.name_chance) else "box"
        )
        return f'<{tag} class="{class_name}" {attributes}>{content}</{tag}>'

    def perhaps_in(self, probability: float, kind: str, content: str) -> str:
        return self.region(kind, content) if self.chance(probability) else content

    def main(self, tag: str, content: str) -> str:
        return f"<{tag} {LABEL_ATTRIBUTE}>{content}</{tag}>"

    def prose(self, max_words: int = 180) -> str:
        words = self.words(1 if self.chance(0.25) else max_words // 10, max_words)
        return words + self.some(0.2, lambda: self.several(1, 4, lambda: self.link(6)))

    def blurb(self, max_words: int) -> str:
        return self.rng.choice(("<p>{}</p>", "<p>{}</p>", "{}")).format(
            self.words(3, max_words)
        )

    def link_list(self, max_words: int) -> str:
        return f"<ul>{self.several(2, 8, lambda: f'<li>{self.link(max_words)}')}</ul>"

    def link(self, max_words: int) -> str:
        return f" <a>{self.words(1, max_words)}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(islice(self.supply, self.size(min_words, max_words)))

    def several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(generate() for _ in range(self.size(min_count, max_count)))

    def some(self, probability: float, generate) -> str:
        return generate() if self.chance(probability) else ""

    def size(self, min_size: int, max_size: int) -> int:
        return round(min_size * (max_size / min_size) ** self.rng.random())

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
