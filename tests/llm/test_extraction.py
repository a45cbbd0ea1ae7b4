"""Tests for min-cut optimality against brute force and for text extraction from synthetic page layouts."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from langcensus.llm import jobs
from langcensus.llm.extraction import (
    PRIOR_WEIGHTS,
    select_content_by_min_cut,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from tests.llm.corpus import generate_text, table
from tests.support import assert_rows_equal, read_records

LINES = [
    "A headline",
    f"{generate_text(1, 50)}.",
    "Short one",
    f"{generate_text(2, 70)}.",
    "Fin.",
]
PARAGRAPHS = "".join(f"<p>{line}</p>" for line in LINES[1:])
ARTICLE = f"<h1>{LINES[0]}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(6))
    + "</ul>"
)
BLURB = f"<p>{generate_text(3, 25)}.</p>"
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 60)}.</p></div>" for n in range(10, 16)
)

LAYOUTS = {
    "elements": f"<header><h1>Site</h1>{BLURB}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside>{BLURB}</aside><footer>{BLURB}</footer>",
    "class names": f'<div class="page has-sidebar"><div id="cookie-notice">{BLURB}</div><div class="post">{ARTICLE}'
    f'</div><div class="sidebar">{BLURB}{LINKS}</div></div>',
    "no hints": f"<div>{BLURB}</div><div>{LINKS}</div><div><div>{ARTICLE}</div><div>{COMMENTS}</div></div>"
    f"<div>{BLURB}</div>",
    "table": f"<table><tr><td>{LINKS}<td><h2>{LINES[0]}</h2>{'<br><br>'.join(LINES[1:])}<td>{BLURB}"
    "<tr><td>© 2020</table>",
    "divisions": f"<div>{LINKS}</div><div><h1>{LINES[0]}</h1>{PARAGRAPHS.replace('p>', 'div>')}</div><div>© 2020</div>",
    "all in a form": f"<form>{LINKS}<div>{ARTICLE}</div><div>© 2020</div></form>",
    "clutter within": f"<article><header><h1>{LINES[0]}</h1></header><p>{LINES[1]}<div class='ad'>{BLURB}</div>"
    f"<h2>{LINES[2]}</h2><form>{BLURB}<button>Go</button></form><p>{LINES[3]}<span hidden>unseen</span>"
    f"<script>document.write('</p>')</script><p>{LINES[4]}{LINKS}<footer>{BLURB}</footer></article>",
    "teasers": f"<article>{ARTICLE}</article><article><h2><a href=x>Other</a></h2>{BLURB}</article>",
    "nested replies": f"<article>{ARTICLE}<section>{f'<article>{BLURB}</article>' * 2}</section></article>",
    "split": f"<h1>{LINES[0]}</h1><div class=x><p>{LINES[1]}<p>{LINES[2]}</div><div class=y>{LINKS}</div>"
    f"<div class=x><p>{LINES[3]}<p>{LINES[4]}</div><div class=z>{BLURB}</div>",
    "bare": f"{ARTICLE}<hr><div>© 2020</div>",
    "comments under a heading": f"<article>{ARTICLE}<section><h3>6 Comments</h3>{COMMENTS}</section></article>",
    "wrapped paragraphs": f"{LINKS}<div>{re.sub('<p>.*?</p>', lambda p: f'<div>{p[0]}</div>', ARTICLE)}</div>{BLURB}",
    "line breaks": f"<div>{BLURB}<div><h1>{LINES[0]}</h1>{'<br>'.join(LINES[1:])}</div>{BLURB}</div>",
    "site name on top": f"<div><h1>Site</h1></div>{BLURB}<article class='has-comments'>{ARTICLE.replace('h1', 'h2')}",
}


@settings(deadline=None)
@given(
    st.lists(st.integers(-5, 5), min_size=6, max_size=6),
    st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=12),
)
def test_min_cut_finds_lowest_cost_labelling(log_odds, edges):
    def compute_cost(content_blocks):
        unary_cost = sum(
            abs(value)
            for block, value in enumerate(log_odds)
            if (value > 0) != (block in content_blocks)
        )
        return unary_cost + sum(
            weight
            for src, dst, weight in edges
            if (src in content_blocks) != (dst in content_blocks)
        )

    labellings = (
        subset for size in range(7) for subset in itertools.combinations(range(6), size)
    )
    assert compute_cost(select_content_by_min_cut(log_odds, edges)) == min(
        map(compute_cost, labellings)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>{LINES[0]} | Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n") == LINES


def test_retains_link_between_content_blocks():
    page = f"<article>{BLURB}<p><a href=x>the source</a></p>{BLURB}{LINKS}</article>"
    assert main_text(page).split("\n")[1:] == ["the source", f"{generate_text(3, 25)}."]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<P>a &amp;lt; b&nbsp;&#233;&#x41; \n\t c<b>d</b> <!-- <p>no --> 1 < 2</P>",
            "a &lt; b éA cd 1 < 2",
        ),
        ('<p title="a > b">one<p>two <i>three<p>four', "one\ntwo three\nfour"),
        ("<p>cut off<script>var a", "cut off"),
        ("<p>one <button><div>press</div></button>two</p>", "one two"),
        ("no markup at all", "no markup at all"),
        (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        (f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
    ],
    ids=range(7),
)
def test_strips_markup_and_decodes_html_entities(source, text):
    assert main_text(source) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ = " x &# <p> </p> <a href=x> </a> <h1> <article> </article> <svg>'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text(" ".join(fragments))


def test_handles_edge_case_rows(spark, small_batches):
    lines = [f"{generate_text(n, 12)}." for n in range(8000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>" + "<p>".join(lines), "\n".join(lines)),
    ]
    pages_df = table(
        spark, [(None, source) for source, _ in cases * 2], "page_id long, html string"
    )
    pages_df = pages_df.withColumns({"text": lit(0), "blocks": lit("mine")})
    assert (
        fit_block_classifier(pages_df)
        == PRIOR_WEIGHTS
        == fit_block_classifier(pages_df.limit(0))
    )
    assert_rows_equal(
        extract_main_text(pages_df), [(None, "mine", text) for _, text in cases * 2]
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_block_classifier_generalizes_across_layouts(spark, small_dir):
    weights = fit_block_classifier(spark.read.parquet(f"{small_dir}/pages.parquet"))
    assert weights != PRIOR_WEIGHTS
    for body in LAYOUTS.values():
        assert (
            main_text(f"<title>{LINES[0]}</title>{body}", weights).split("\n") == LINES
        )


def test_job_on_sample_data(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.split("</?article>", page["html"])[1]),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        jobs.extract_pages(spark, sample_dir),
        map(build_expected_row, read_records(sample_dir, "pages")),
    )
