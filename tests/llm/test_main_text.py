"""Test that extraction returns the full article and no boilerplate across a range of synthetic page layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)
from tests.support import load, get_physical_plan, collect_sorted_tuples
from wearcast.llm import reports
from wearcast.llm.main_text import (
    extract_main_text,
    extract_page_text,
    find_dense_regions,
)
from wearcast.sources.workspace import create_small_dataframe

BLOCKS = ["The title", generate_text(1, 60), "Short.", generate_text(2, 40), "End."]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST = f"<p>{BLOCKS[1]}<p>{BLOCKS[2]}</p>"
SECOND = f"<p>{BLOCKS[3]}</p><p>{BLOCKS[4]}"
ARTICLE = TITLE + FIRST + SECOND
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3, "bb")}</a>' for n in range(6))
    + "</ul>"
)
NOISE = generate_text(3, 25, "bb")
COMMENTS_HTML = "".join(
    f'<div class="k7"><b>reader {n}</b><p>{generate_text(n, 70, "bb")}</p></div>'
    for n in range(5)
)
HEAD = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = "</p><p>" < 3</script></head>'

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{NOISE}</header><nav>{MENU}</nav><main><article><header>{TITLE}</header>"
    f"<section>{FIRST}</section><aside>{NOISE}</aside><section>{SECOND}</section><footer>{NOISE}</footer></article>"
    f"<section>{COMMENTS_HTML}</section></main><form><p>{NOISE}</p><input></form><footer>{NOISE}</footer>",
    "named boxes": f'<div class="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div id=content>'
    f'{TITLE}{FIRST}<div class="ad-slot">{NOISE}</div>{SECOND}</div><div id="sidebar">{NOISE}</div></div>',
    "long named comments": f'<div>{ARTICLE}</div><div id="comments">{COMMENTS_HTML * 9}</div>',
    "unnamed boxes": f"<div><div>{NOISE}</div><div>{MENU}</div><div>{ARTICLE}</div><div>{COMMENTS_HTML}</div>"
    f"<div><h3>About</h3><p>{NOISE}</p>{MENU}</div><div>{NOISE}</div></div>",
    "a table": f"<table><tr><td>{MENU}<td>{'<br><br>'.join(BLOCKS)}<td>{NOISE}<tr><td>{NOISE}</table>",
    "a box for each paragraph": f"{MENU}<div>{''.join(f'<div><p>{block}</p></div>' for block in BLOCKS)}</div>{NOISE}",
    "parts of one class": f"{MENU}<div>{TITLE}<div class=part>{FIRST}</div>{MENU}<div class=part>{SECOND}</div></div>",
    "no boxes": f"<p>Welcome</p>{MENU}{ARTICLE}{MENU}<p>All rights reserved</p>",
    "all in a form": f"<FORM><DIV>{MENU}</DIV><DIV>{ARTICLE}</DIV><P HIDDEN>{NOISE}</P></FORM>",
    "teasers": f"<article>{ARTICLE}</article><div><article><h2>Also</h2><p>{NOISE}</p></article></div>",
}


def test_dense_regions_start_at_density_spike_and_end_at_drop():
    lengths = [5, 0, 0, 0, 9, 90, 0, 0, 4, 0, 0, 0, 30, 30, 0, 0, 0, 50, 50]
    assert find_dense_regions(lengths, window=3, surge=80) == [(4, 11), (17, 19)]
    assert find_dense_regions([0, 7, 0], window=3, surge=80) == [(1, 3)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html>{HEAD}<body><!-- <p>gone</p> -->{LAYOUTS[layout]}</body></html>"
        ).split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;amp; b\n\t&lt;i&gt; &#233;&#x4E2D;&nbsp;un<b>broken</b> </p>",
            "a &amp; b <i> é中 unbroken",
        ),
        (
            '<p title="a > b">1 < 2, <a href=x>see</a> <span class="ad">buy</span>this',
            "1 < 2, see this",
        ),
        ("</div></p>text<script>never closed", "text"),
        ("<p>text<!-- never closed", "text"),
        (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
    ],
)
def test_html_parsing_edge_cases(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <li> <h1> <article> <a</a> < > = ' &# x \n".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_case_rows(spark):
    paragraphs = [f"{n} {generate_text(n % 9, 12)}" for n in range(20_000)]
    nested_html = "<div>" * 5000 + "<p>" + "<p>".join(paragraphs)
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", "🙂"),
        (3, "u", "🙂"),
        (4, "u", nested_html),
    ]
    pages = add_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string"),
        "text",
    )
    extracted = extract_main_text(pages)
    full_text = "\n".join(paragraphs)
    expected = [
        (None, "", 0),
        (1, "", 0),
        (3, "🙂", 1),
        (3, "🙂", 1),
        (4, full_text, len(full_text)),
    ]
    assert collect_sorted_tuples(extracted, "page_id", "text", "n_chars") == expected
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).count() == 0
    assert_conflicting_columns_preserved(extracted)


def extract_article_text(page):
    article_html = re.search("<article>(.*?)(?:</article>|$)", page, re.S)[1]
    blocks = (
        html.unescape(re.sub("</?b>", "", block))
        for block in re.split("</?(?:p|h1|br)>", article_html)
    )
    return "\n".join(" ".join(block.split()) for block in blocks if block.strip())


def test_text_density_finds_article_without_semantic_tags_or_classes(sample_dir):
    for page in load(sample_dir, "pages").html:
        generic_html = re.sub(
            ' class="[^"]*"',
            "",
            re.sub("<(/?)(?:article|nav|footer)>", r"<\1div>", page),
        )
        assert extract_page_text(
            generic_html.replace("h1>", "p>")
        ) == extract_article_text(page)


def test_sample_data_matches_article_tag_content(spark, sample_dir):
    expected = sorted(
        (page.page_id, extract_article_text(page.html))
        for page in load(sample_dir, "pages").itertuples()
    )
    assert (
        collect_sorted_tuples(reports.page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )
