"""Tests for minimum cuts against brute force and for main text extraction on synthetic pages."""

import html
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmart.llm import queries
from creditmart.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from creditmart.llm.min_cut import source_side
from creditmart.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset

FIRST_PARAGRAPH = "The river rose all night, and by morning the lower meadows had become one wide lake."
SECOND_PARAGRAPH = "Farmers drove their herds uphill, while the ferry carried children to school as usual."
ASIDE_TEXT = "This is a long and well-formed sentence, but it is no part of the story on this page."
ARTICLE_HTML = (
    f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>Or so.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"High water\n{FIRST_PARAGRAPH}\nOr so.\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul>" + "<li><a href='/'>Another section</a>" * 6 + "</ul>"

LAYOUTS = {
    "tags": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{ASIDE_TEXT}</aside><form><p>{ASIDE_TEXT}<input></form></main><footer>{ASIDE_TEXT}</footer>",
    "names": f"<div id=topMenu>{MENU_HTML}</div><div class='cookie-notice'><p>{ASIDE_TEXT}</div>"
    f"<div class=post_content>{ARTICLE_HTML}</div><div role=complementary><p>{ASIDE_TEXT}</div>",
    "no marks": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div>"
    "<div>&copy; Example <a href='/'>Imprint</a></div>",
    "unmarked comments": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>Reader</b><p>{ASIDE_TEXT}</p></div>" * 3
    + f"</div></div><div><p>{ASIDE_TEXT}</div>",
    "neighbours in main": f"{MENU_HTML}<main><div>{ARTICLE_HTML}</div><section><h2>Also</h2><p>{ASIDE_TEXT}</main>",
    "title above the body": f"<div class=site-header><h1>Site</h1><p>{ASIDE_TEXT}</div><div>"
    f"<div class=post-header>{ARTICLE_HTML.replace('</h1>', '</h1></div><div>')}</div></div>{MENU_HTML}",
    "empty lines": f"{MENU_HTML}<div><h1>High water</h1>{FIRST_PARAGRAPH}<br><br>Or so.<br>\n<br>{SECOND_PARAGRAPH}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Contact</a></table>",
    "many comments": f"<article>{ARTICLE_HTML}<section id=comments>"
    + f"<article><p>{ASIDE_TEXT}</p></article>" * 30,
    "advert inside": f"<article>{ARTICLE_HTML.replace('<p>Or', f'<div class=ad>{ASIDE_TEXT}</div><p>Or')}",
    "wrapped in a form": f"<form><div class=has-sidebar><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div>",
    "title in a header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}{MENU_HTML}",
    "hidden parts": f"<title>{ASIDE_TEXT}</title><article>{ARTICLE_HTML}<p hidden>{ASIDE_TEXT}<!-- <p>{ASIDE_TEXT} -->"
    f"<div style='display: none'><p>{ASIDE_TEXT}</div><script>a = '<p>b</p>'</script><![odd]>",
}


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return fit_block_classifier(queries.read_table(spark, small_dir, "pages"))


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(1, 6), st.integers(0, 6)), max_size=14
    ),
)
@settings(deadline=None, database=None)
def test_min_cut_cost_matches_brute_force_optimum(node_scores, edge_specs):
    edges = [(node, (node + offset) % 7, weight) for node, offset, weight in edge_specs]

    def cost(labels) -> tuple[int, int]:
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(
            score for score, selected in zip(node_scores, labels) if selected
        ), sum(labels)

    assert cost(source_side(node_scores, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(fitted, layout):
    assert (
        main_text(LAYOUTS[layout]) == main_text(LAYOUTS[layout], fitted) == ARTICLE_TEXT
    )


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    link = "<p><a href='/'>See the map</a></p>"
    extracted = main_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>"
    )
    assert extracted.split("\n") == [FIRST_PARAGRAPH, "See the map", SECOND_PARAGRAPH]
    assert (
        main_text(
            f"<div>{link}<p>Or so.</p>{link}</div><div><p>{FIRST_PARAGRAPH}</div>"
        )
        == FIRST_PARAGRAPH
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<article><p>\n Fish &amp;amp;\t<b>chi</b>ps&#33;<br>&eacute;t&#xE9; <p><i>1 < 2"
    assert main_text(page) == "Fish &amp; chips! été\n1 < 2"


def test_long_and_deeply_nested_pages_are_not_truncated():
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}<div class=ad>Buy</div>" * 10_000
    assert main_text(long_page).split("\n") == [FIRST_PARAGRAPH] * 10_000
    assert (
        main_text("<div><span>" * 20_000 + f"<p>{FIRST_PARAGRAPH}") == FIRST_PARAGRAPH
    )


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|.", "".join(LAYOUTS.values())[::3] + "<&#;")
        )
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_yields_trimmed_lines(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments)).split("\n")
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (3, MENU_HTML, "old"),
        *[(4, ARTICLE_HTML, "old")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id int, html string, text string")
    )
    assert (
        fit_block_classifier(pages_df)
        == fit_block_classifier(pages_df.limit(0))
        == DEFAULT_WEIGHTS
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.drop("html").columns
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        [(1, ""), (None, ""), (3, ""), (4, ARTICLE_TEXT), (4, ARTICLE_TEXT)]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_query_returns_article_for_each_page(spark, medium_dir):
    expected = []
    for page in pq.read_table(Path(medium_dir, "pages.parquet")).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.page_texts(spark, medium_dir)) == to_multiset(expected)
