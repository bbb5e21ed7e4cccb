"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshare.llm.html_text import (
    select_main_lines,
    extract_article_text,
    strip_markup,
)
from gridshare.llm.jobs import extract_main_text
from tests.llm.corpora import in_order, random_text, read_rows

FIRST_PARAGRAPH = "The river rose through the night and by morning the lower meadows lay under a sheet of brown water."
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where the old road still runs dry between the two villages."
THIRD_PARAGRAPH = "Nobody remembers a flood this early in the year, and the mill has stopped for the first time in decades."
NOISE = "Readers have a great deal to say about all this, and some of them say it at a remarkable length indeed."
ARTICLE = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED = ["Flood", FIRST_PARAGRAPH, "Short.", SECOND_PARAGRAPH]
TAG_SOUP = "< > </ <p> </p> <div> </div> <article> </article> <nav> <a> <h1> & # x ' <![".split()
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)


def extract(markup):
    return select_main_lines(strip_markup(markup, 3), 3, 80)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><p>{NOISE}</p></header><nav>{MENU}</nav><article>{ARTICLE}</article>"
        f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
        f'<div class="cookie-notice">{NOISE}</div><div id="content">{ARTICLE}</div>'
        f'<div id="comments"><article><p>{NOISE * 9}</p></article></div>',
        f"<div>{MENU}</div><div>{NOISE}</div><div>{ARTICLE}</div><div><p>{NOISE}</p><p>{NOISE}</p></div><div>©</div>",
        f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>Offer</p><p>{NOISE}</p></table>",
        f'<body class="sidebar"><form><div class="has-sidebar">{ARTICLE}</div></form><form><p>{NOISE}</p></form>',
        f"<nav>{MENU}<main>{ARTICLE}</main><p>{NOISE}",
        f"<main><article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class='inlineAd'>{NOISE}</div><p>Short."
        f"{MENU}<div><div><p>{SECOND_PARAGRAPH}</p></div></div><footer>{NOISE}</footer></article><div>{NOISE}</div></main>",
        f'<script>var p = "<p>{NOISE}</p>";</script><style>p {{}}</style><!-- <p>{NOISE}</p> -->{ARTICLE}'
        f'<p hidden>{NOISE}</p><p style="display: none">{NOISE}</p><img alt="a > b"><button>Share</button>',
        f"<div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>Short.</div><div>{SECOND_PARAGRAPH}</div></div><div>{MENU}</div>",
    ],
)
def test_extracts_article_from_different_layouts(page):
    assert extract(page) == EXPECTED


def test_keeps_both_dense_text_blocks_and_drops_the_menu_between_them():
    assert extract(
        f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>{MENU}<p>{THIRD_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p>{MENU}<p>Imprint</p>"
    ) == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        THIRD_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]


@pytest.mark.parametrize("boxes", [1, 9])
@pytest.mark.parametrize("wrapper", ["main", "div", "section", "body"])
def test_article_with_heading_spans_sibling_containers(wrapper, boxes):
    siblings = f"<div><p>{THIRD_PARAGRAPH}</p><p>{FIRST_PARAGRAPH}</p></div>" * boxes
    page = f"<{wrapper}><div>{ARTICLE}</div>{siblings}<div>{MENU}</div></{wrapper}><div>Imprint</div>"
    assert extract(page) == EXPECTED + [THIRD_PARAGRAPH, FIRST_PARAGRAPH] * boxes


@pytest.mark.parametrize("wrapper", ["main", "div", "body"])
def test_embedded_links_do_not_truncate_article_with_heading(wrapper):
    links = '<p><a href="/">Elsewhere</a></p>' * 3
    page = f"<{wrapper}>{ARTICLE}{links}<h2>Later</h2>{links}<p>{THIRD_PARAGRAPH}</p></{wrapper}>"
    assert extract(page) == [*EXPECTED, "Later", THIRD_PARAGRAPH]


@pytest.mark.parametrize(
    "name",
    ["related-work", "side-effects", "binary-search", "discussion", "cookie-dough"],
)
def test_keeps_article_sections_with_boilerplate_like_ids(name):
    page = f'<article>{ARTICLE}<section id="{name}"><h2 id="{name}">More</h2><p>{THIRD_PARAGRAPH}</p></section>'
    page += f'<div class="related-posts">{NOISE}</div><section id="comments"><p>{NOISE}</p></section></article>'
    assert extract(page) == [*EXPECTED, "More", THIRD_PARAGRAPH]


def test_ambiguous_class_names_only_downweight_lines():
    article = ARTICLE.replace("h1", "h2")
    assert (
        extract(
            f'<div class="content-sidebar-wrap">{article}<div class="sidebar">{NOISE}</div></div>'
        )
        == EXPECTED
    )
    assert (
        extract(f'<div class="content-sidebar-wrap"><article>{article}</article></div>')
        == EXPECTED
    )
    assert (
        extract(
            f'<div><div>{article}</div><div class="side-offers"><p>{NOISE * 3}</p></div></div>'
        )
        == EXPECTED
    )


@pytest.mark.parametrize("opening", ["<h3>2 Comments</h3>", "<p>Sam says:</p>"])
def test_article_ends_at_unmarked_comments_or_copyright_notice(opening):
    comments = f"<div>{opening}<p>{NOISE}</p><p>{NOISE}</p></div>"
    copyright_notice = f"<p>Copyright 2020 Example. {NOISE}</p>"
    assert (
        extract(f"<div><div>{ARTICLE}</div>{comments}{copyright_notice}</div>")
        == EXPECTED
    )
    assert extract(f"<div><div>{ARTICLE}</div>{copyright_notice}</div>") == EXPECTED


def plain_line_blocks(page):
    """Extract text from the first three-line window with at least 80 non-space characters up to the next empty window."""
    lines = [re.sub("<a .*?</a>|<.*?>", "", block) for block in page.split("<p>")]
    window_lengths = [
        len("".join(lines[start : start + 3]).replace(" ", ""))
        for start in range(len(lines))
    ]
    content_start = next(
        start for start, length in enumerate(window_lengths) if length >= 80
    )
    return "\n".join(
        filter(
            None, lines[content_start : [*window_lengths, 0].index(0, content_start)]
        )
    )


def test_uses_only_text_density_on_pages_without_semantic_markup(spark, tmp_path):
    rng = random.Random(0)
    links = '<p><a href="/">Elsewhere</a>'

    def make_boilerplate():
        return links * 3 + "".join(
            f"<p>{random_text(rng, rng.randint(1, 5))}{links * rng.randint(3, 6)}"
            for _ in range(4)
        )

    articles = [
        [
            random_text(rng, 40),
            *(random_text(rng, rng.randint(1, 40)) for _ in range(n % 9)),
        ]
        for n in range(50)
    ]
    pages = [
        f"{make_boilerplate()}<p>{'<p>'.join(article)}{make_boilerplate()}"
        for article in articles
    ]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = [
        row.text for row in sorted(extract_main_text(spark, str(tmp_path)).collect())
    ]
    assert (
        actual == list(map(plain_line_blocks, pages)) == list(map("\n".join, articles))
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600; <b>bo</b>ld 1 < 2 &amp;lt; </p><p>x<br>y</article>"
    assert extract(page) == ["a&b <p> é😀 bold 1 < 2 &lt;", "x", "y"]


def test_prefers_short_article_over_longer_surrounding_text():
    assert extract(
        f"<div>{NOISE}</div><article><p>Hi.</p></article><div>{NOISE}</div>"
    ) == ["Hi."]


def test_single_link_in_article_is_not_treated_as_navigation():
    assert extract(f'<article>{ARTICLE}<p><a href="/">Source</a></p></article>') == [
        *EXPECTED,
        "Source",
    ]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a ", "<!--", "</p>", "<script ", '<a b="', "<", "&#1", "1", "<main>x"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract("&#" + piece * 100_000)
    assert time.process_time() - start_time < 20


@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_tag_soup_yields_non_empty_trimmed_lines(fragments):
    assert all(
        line and line == " ".join(line.split()) for line in extract("".join(fragments))
    )


def test_edge_case_pages(spark):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}</p>" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU),
        (None, "bare text"),
        (None, "bare text"),
        (4, long_page),
    ]
    pages = spark.createDataFrame(rows, "text long, html string")
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "bare text"),
        (None, "bare text"),
        (4, "\n".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    assert in_order(
        pages.select("text", extract_article_text("html")).collect()
    ) == in_order(expected)
    assert pages.limit(0).select(extract_article_text("html")).collect() == []


def test_job_extracts_article_blocks_from_sample_pages(spark, medium_region):
    expected = []
    for page_id, url, markup in read_rows(
        medium_region, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert in_order(extract_main_text(spark, medium_region).collect()) == in_order(
        expected
    )
