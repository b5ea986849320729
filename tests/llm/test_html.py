import re
from html import unescape

import numpy as np
import pytest

from tabulyst.llm.html import fit_content_model, labelled_pages
from tabulyst.llm.html.dom import Nodes
from tabulyst.llm.html.extraction import decode_hierarchy
from tabulyst.sources.tables import read_table
from tests.comparison import rows

# Synthetic page templates. Only the title and the numbered placeholders are main content.
SITES = [
    """<header><h1><a href="/">Site</a></h1><nav>{menu}</nav></header><main><article>
    <h1>{title}</h1><p>{0}</p><aside>{other}</aside><p>{1}</p><div class="ad-slot">{other}</div>
    <p>{2}</p></article><section id="comments"><article><p>{other}</p></article></section></main>
    <footer>{other}</footer>""",
    """<div id="cookieBar">{other}<button>OK</button></div><div class="top-menu">{menu}</div>
    <div class="layout has-sidebar"><div class="post"><h1>{title}</h1><div class="post-body">
    <p>{0}<p>{1}<blockquote>{2}</blockquote></div></div><div class="sidebar"><p>{other}</p></div>
    </div><form><label>{other}</label></form><div class="footer">{other}</div>""",
    """<div class="x1">{menu}</div><div class="x2"><div class="x3"><h1>{title}</h1><p>{0}</p>
    <p>{1}</p><p>{2}</p></div><div class="x4"><h3>3 replies</h3><div><b>Kim</b><p>{other}</p></div>
    <div><b>Sam</b><p>{other}</p></div></div></div>
    <div class="x5">{menu}<p>All rights kept</p></div>""",
    """<table><tr><td>{menu}<td><h2>{title}</h2><div>{0}<br><br>{1}<br>{2}</div></table>
    <center><a href="/">Home</a> | <a href="/about">About</a></center>""",
    """<form id="whole"><nav>{menu}</nav><article><header><h1>{title}</h1></header><section>
    <p>{0}</p></section><section><ul><li>{1}<li>{2}</ul></section><footer>{other}</footer>
    </article></form>""",
]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return fit_content_model(labelled_pages(read_table(spark, tiny_dir, "pages")))


def extract_main_texts(frame, model, pages):
    df = frame(enumerate(pages), "text int, html string")
    return [text for _, text in rows(df.select("text", model.main_text("html")))]


def test_parses_text_blocks_from_malformed_html():
    page = """<title>no</title><script>a="</p><p>no"</script><!-- <p>no --><P title="a>b">o<b>n</b>e
        &amp; 1 < 2<br>two</div><p>&lt;p&gt;&nbsp;three<ul><li>four<li>five</ul>six<a href="cut"""
    assert list(filter(None, Nodes.parse([page]).texts)) == [
        "one & 1 < 2 two",
        "<p> three",
        "four",
        "five",
        "six",
    ]


def test_node_is_selected_only_with_its_ancestors():
    nodes = Nodes.parse(["<div>saved</div><div>lost</div>"])
    selected = decode_hierarchy(nodes, np.array([1.0, -1, 3, -3, 1]))
    assert selected.tolist() == [True, True, True, False, False]


def test_extracts_exact_article_text_from_unseen_pages(spark, sample_dir, model):
    pages = read_table(spark, sample_dir, "pages")
    for html, text in pages.select("html", model.main_text("html")).collect():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        assert text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize(
    "site", SITES, ids=["tags", "names", "opaque", "table", "wrapped"]
)
def test_generalizes_to_unseen_layouts(frame, model, prose, rng, site):
    menu = (
        "<ul>"
        + "".join(f'<li><a href="#">{prose(2)}</a></li>' for _ in range(5))
        + "</ul>"
    )
    articles = [[prose(5), *map(prose, rng.integers(15, 120, 3))] for _ in range(20)]
    pages = [
        site.format(*body, title=title, menu=menu, other=prose(35))
        for title, *body in articles
    ]
    actual = extract_main_texts(frame, model, pages)
    assert (
        np.mean([text == " ".join(article) for text, article in zip(actual, articles)])
        >= 0.9
    )


def test_handles_edge_case_pages(frame, model, prose):
    text = prose(40)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav><script>unclosed", ""),
        (text, text),
        (f"<form><h2>Title</h2><p>{text}</form>", f"Title {text}"),
        (
            f"<h1>Title</h1><p>{text}<aside><h1>Also</h1><p>Read this.</aside>",
            f"Title {text}",
        ),
        *[("<article><p>Short.</p></article>", "Short.")] * 2,
        (f"<article>{f'<p>{text}' * 5000}", " ".join([text] * 5000)),
        (f"{'<div>' * 5000}<article><p>{text}", text),
    ]
    assert extract_main_texts(frame, model, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_handles_empty_crawl(frame):
    model = fit_content_model(labelled_pages(frame([], "page_id bigint, html string")))
    assert extract_main_texts(frame, model, []) == [] and extract_main_texts(
        frame, model, ["<p>text"]
    ) == [""]
