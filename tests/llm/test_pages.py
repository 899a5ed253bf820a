"""Tests for main-text extraction on synthetic pages with known article content."""

import html
import re

import pytest

from ballast.llm import queries
from ballast.llm.pages.extraction import extract_main_text
from ballast.llm.pages.tag_paths import main_blocks
from tests.llm.corpus import (
    index_by_id,
    make_documents_from_texts,
    read_table_rows,
    with_extra_columns,
)

FIRST = (
    "The river rose overnight, and by morning the lower fields were gone. " * 4
    + "Nobody was hurt."
)
SECOND_PARAGRAPH = (
    "Farmers, who had seen it coming, moved their herds uphill. " * 4 + "They wait."
)
ARTICLE = ["Flood", FIRST, "What next", "Sandbags", "Pumps", "Short.", SECOND_PARAGRAPH]
BODY = f"<p>{FIRST}<h2>What next</h2><ul><li>Sandbags<li>Pumps</ul><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
MENU = "<ul><li><a href='/'>Home, at last.</a><li><a href=/news/>News</a></ul>"
COOKIE_NOTICE = (
    "We use cookies, as everyone does. By reading on, you agree to that, and to more."
)
COMMENT = "<p>" + "Well, I think, frankly, that this is wrong. " * 12 + "</p>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Site</h1>{MENU}</header><main><article><header><h1>Flood</h1><p>By A. Writer
        </header>{BODY}<aside>{COMMENT}</aside><footer>Share this.</footer></article>
        <article>{COMMENT * 3}</article></main><form><p>{COOKIE_NOTICE}<button>Agree</button></form>""",
    "telling names": f"""<div id=cookieBanner>{COOKIE_NOTICE}</div><div class="page has-sidebar"><div class=content>
        <h1>Flood</h1><div class="ad-slot">Buy now, pay later.</div>{BODY}<div id=comments>{COMMENT * 5}</div></div>
        <div class=sidebar>{COMMENT}</div></div>""",
    "meaningless names": f"""<div class=a>{MENU}</div><div class=b><p>{COOKIE_NOTICE}</div><div class=c><div class=d>
        <h1>Flood</h1></div><div class=e>{BODY}<div class=f>Buy now, pay later.</div></div></div>
        <div class=g>{f"<div class=h>{COMMENT}</div>" * 4}</div><div class=i>{COOKIE_NOTICE}</div>""",
    "a table in a form": f"""<form><table><tr><td>{MENU}<td><h1>Flood</h1>{BODY}<td><p>{COOKIE_NOTICE}
        <tr><td colspan=3>All rights reserved.</table></form>""",
    "no containers": f"<body><div>{MENU}</div><h1>Flood</h1>{BODY}<div><p>{COOKIE_NOTICE}</p></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_blocks(LAYOUTS[layout]) == ARTICLE


def test_extracts_article_without_headline_using_only_ratios():
    page = f"<div class=a>{MENU}</div><div class=b>{BODY}</div><div class=c><p>Imprint<p>Jobs</div><div>{COOKIE_NOTICE}</div>"
    assert main_blocks(page) == ARTICLE[1:]


def test_strips_markup_and_decodes_html_entities():
    page = """<title>No</title><style>p > b {}</style><article><h1> A &amp;amp; B </h1><!-- <p>no</p> -->
        <p title="a > b">One<b>word</b>,\n\t two&nbsp;&#x33; &lt;i&gt; 1 < 2<script>"</p>"</script> <a href=x>end</a>.
        <span hidden>no</span><br>Next <b>line.<p>Unclosed.<table><tr><td>Cell</td></tr></table></article>"""
    assert main_blocks(page) == [
        "A &amp; B",
        "Oneword, two 3 <i> 1 < 2 end.",
        "Next line.",
        "Unclosed.",
        "Cell",
    ]


def test_misnested_inline_tags_do_not_split_blocks():
    assert main_blocks("<b><p>One</b> sentence, whole.</p>") == ["One sentence, whole."]


def test_handles_edge_case_rows(spark):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer>": "",
        "just  text": "just text",
        "<p>Kept.</p>" + "<a <!-- <script " * 50_000: "Kept.",
        "<div><b>" * 30_000 + "Deep." + "</i>" * 30_000: "Deep.",
        "<p>Again and again.</p>" * 50_000: "\n".join(["Again and again."] * 50_000),
        "&#" + "1" * 5_000 + ";": "�",
    }
    pages_df = with_extra_columns(
        make_documents_from_texts(spark, text_by_html).withColumnRenamed(
            "text", "html"
        ),
        "text",
        "row",
    )
    extracted = extract_main_text(pages_df.union(pages_df)).collect()
    assert len(extracted) == 2 * len(text_by_html)
    assert all(
        (row.text, row.row) == (text_by_html[row.html], "row") for row in extracted
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_returns_article_element_text(spark, large_data):
    actual = index_by_id(queries.page_texts(spark, large_data), "page_id")
    for page in read_table_rows(large_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual.pop(page["page_id"]))[1:] == (page["url"], text, len(text))
    assert not actual
