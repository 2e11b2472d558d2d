"""Tests for main text extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flockmart.llm import jobs
from flockmart.llm.main_text import extract_main_text, extract_article
from tests.llm.corpus import column, generate_text, add_conflicting_columns
from tests.support import get_physical_plan

ARTICLE_BLOCKS = [
    "The title",
    generate_text(1, 80),
    "Short.",
    "A heading",
    "An item",
    generate_text(2, 50),
    "A quote",
]
BODY = "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><ul><li>{}</ul><p>{}</p><blockquote>{}</blockquote>"
BODY = BODY.format(*ARTICLE_BLOCKS)
MENU = (
    "<ul><li><a href='/'>Home</a><li><a href='/news'>News, sport and weather</a></ul>"
)
BOILERPLATE_TEXT = generate_text(3, 15)
LONG_COMMENT = f"<div><b>Someone</b><p>{generate_text(4, 400)}</p></div>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1>{MENU}</header><main><article>{BODY}
        <aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer></article>
        <section id=comments><article>{LONG_COMMENT}</article></section></main><p>{BOILERPLATE_TEXT}""",
    "class names": f"""<div class='page has-sidebar'><div class=cookieNotice>{BOILERPLATE_TEXT}</div>
        <div class=post>{BODY}<div class=ad-slot>{BOILERPLATE_TEXT}</div></div>
        <div class=comment-list>{LONG_COMMENT}</div><div id=sidebar><p>{BOILERPLATE_TEXT}</div></div>""",
    "no hints": f"""<div>{MENU}</div><div><div>{BODY}</div><div><h3>About</h3><p>{BOILERPLATE_TEXT}</p></div>
        </div><div><div><div>Someone</div><p>{BOILERPLATE_TEXT}</p></div></div><div>{BOILERPLATE_TEXT}</div>""",
    "misleading wrapper": f"<div class='sidebar-left'>{BODY}</div><div class=sidebar><p>{BOILERPLATE_TEXT}",
    "unmarked comments": f"<h1>Site</h1><main><article>{BODY}</article>{LONG_COMMENT}</main>",
    "sections": f"<section>{BODY}</section><section><h3>About</h3><p>{BOILERPLATE_TEXT}</section>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{BOILERPLATE_TEXT}<p>More.<tr><td>{BOILERPLATE_TEXT}</table>",
    "all in a form": f"<form><nav>{MENU}</nav><article>{BODY}</article></form><form>{BOILERPLATE_TEXT}</form>",
    "links in the article": f"<article>{BODY}<h3>Read on</h3><div>{MENU}</div></article>",
    "hidden parts": f"""<article>{BODY}<p hidden>{BOILERPLATE_TEXT}<p><span style='display: none'>{BOILERPLATE_TEXT}
        </span><button>Share</button><!-- {BOILERPLATE_TEXT} --><script>var p = "</p>{BOILERPLATE_TEXT}";</script>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    page = f"<html><head><title>{BOILERPLATE_TEXT}</title><style>p {{}}</style><body>{LAYOUTS[layout]}"
    assert extract_article(page).split("\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize("cards", [1, 3, 10])
@pytest.mark.parametrize("heading", ["h1", "h3"])
def test_prefers_untagged_main_content_over_teaser_articles(cards, heading):
    teasers = (
        f"<article><{heading}>Teaser</{heading}><p>{BOILERPLATE_TEXT}</p></article>"
        * cards
    )
    assert (
        extract_article(f"<body><div>{BODY}</div><div>{teasers}</div>").split("\n")
        == ARTICLE_BLOCKS
    )


def test_keeps_title_above_article_element():
    page = f"<body><h1>Title</h1><div>By someone</div><article><p>{ARTICLE_BLOCKS[1]}</article>"
    assert extract_article(page).split("\n") == ["Title", ARTICLE_BLOCKS[1]]


def test_extracts_individually_wrapped_paragraphs():
    wrapped = "".join(f"<div><p>{text}</p></div>" for text in ARTICLE_BLOCKS)
    assert (
        extract_article(
            f"<body><div>{wrapped}</div><div>{BOILERPLATE_TEXT}</div>"
        ).split("\n")
        == ARTICLE_BLOCKS
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> Fish\n&amp;\t<b>ch</b>ips &lt;3 &#8364;5,&nbsp;see <a href=/>this</a>.<br>Next</p>"
    assert extract_article(page) == "Fish & chips <3 €5, see this.\nNext"


def test_handles_long_and_deeply_nested_pages():
    assert extract_article("<article>" + "<p>Again." * 50_000) == "\n".join(
        ["Again."] * 50_000
    )
    assert (
        extract_article("<div>" * 20_000 + "Deep." + "</span></p>" * 20_000) == "Deep."
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h1> <main> <nav> <a href=x> <svg> <![x <!-- <? < &# a. <td>"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())))
def test_tolerates_malformed_html(fragments):
    assert "\n\n" not in extract_article(" ".join(fragments))


def test_handles_empty_pages_column_conflicts_duplicates_and_empty_input(spark):
    markup = [
        None,
        "",
        f"<nav>{BOILERPLATE_TEXT}</nav>",
        "plain 😀",
        "<p class=a>One.<p class=b>Two.",
    ]
    pages = spark.createDataFrame(
        list(enumerate(markup)) * 2, "page_id long, html string"
    )
    extracted = extract_main_text(add_conflicting_columns(pages, "text", "n_chars"))
    assert column(extracted, "text", "page_id")[::2] == [
        "",
        "",
        "",
        "plain 😀",
        "One.\nTwo.",
    ]
    assert column(extracted, "n_chars", "page_id")[1::2] == [0, 0, 0, 7, 9]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_article_elements_without_shuffle(spark, sample_folder):
    def get_expected_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    extracted = jobs.main_texts(spark, sample_folder)
    pages = column(jobs.read_table(spark, sample_folder, "pages"), "html", "page_id")
    assert "Exchange" not in get_physical_plan(extracted)
    assert column(extracted, "text", "page_id") == list(map(get_expected_text, pages))
