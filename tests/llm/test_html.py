"""Tests for main text extraction on pages not seen during training. All pages are synthetic."""

from __future__ import annotations

import html
import itertools
import random
import re

import numpy as np
import pytest

from millrace.llm.html.boosting import fit_forest
from millrace.llm.html.dom import parse_pages
from millrace.llm.html.extraction import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
)
from millrace.llm.html.layouts import Layout, generate_synthetic_pages
from millrace.llm.jobs import NUM_SYNTHETIC_PAGES
from millrace.sources.tables import read_table
from tests.comparing import create_df, rows_of
from tests.llm.corpus import with_conflicting_columns, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"

RNG = random.Random(0)
TITLE, FIRST, SECOND, THIRD, SHORT = (
    generate_text(RNG, length) for length in (7, 90, 60, 120, 2)
)
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "start": f"<p>{FIRST}</p><p>{SHORT}</p>",
    "rest": f"<p>{SECOND}</p><p>{THIRD}</p>",
    "links": "<ul>"
    + "".join(f'<li><a href="/">{generate_text(RNG, 2)}</a>' for _ in range(6))
    + "</ul>",
    "blurb": f"<p>{generate_text(RNG, 25)}</p>",
    "remarks": "".join(
        f"<div><b>{generate_text(RNG, 2)}</b><p>{generate_text(RNG, 40 * n)}</p></div>"
        for n in (1, 4, 2, 3)
    ),
}
LAYOUTS = {
    "elements": (
        "<header>{blurb}<nav>{links}</nav></header><main><article>{title}{start}<aside>{blurb}</aside>{rest}</article>"
        "<section id=comments>{remarks}</section></main><aside>{blurb}{blurb}</aside><footer>{blurb}</footer>"
    ),
    "class names": (
        "<div class=cookieBar>{blurb}<button>OK</button></div><div id=topnav>{links}</div>"
        "<div class='wrap has-sidebar'>"
        "<div class=post>{title}<div class=post-body>{start}<div class=ad-slot>{blurb}</div>{rest}</div></div>"
        "<div class=sidebar>{blurb}{links}</div></div><div class=comment-list>{remarks}</div><div id=foot>{blurb}</div>"
    ),
    "no hints": (
        "<div class=q1>{links}</div><div class=q2>{blurb}</div><div class=q3><div class=q4>{title}{start}{rest}</div>"
        "<div class=q5>{remarks}</div></div><div class=q6>{blurb}{links}</div>"
    ),
    "table": "<table><tr><td colspan=2>{links}<tr><td>{links}{blurb}<td>{title}{start}{rest}<tr><td>{blurb}</table>",
    "all in the article": (
        "<article><header>{title}</header>{start}<form>{blurb}<input></form>{rest}<div class=share>{links}</div>"
        "<section class=comments>{remarks}</section><footer>{blurb}</footer></article>"
    ),
    "roles and parts": (
        "<div role=dialog>{blurb}</div><div role=navigation>{links}</div><div>{title}<div class=part>{start}</div>"
        "<div class=ad>{blurb}</div><div class=part><div><div>{rest}</div></div></div></div><footer>{blurb}</footer>"
    ),
    "all in a form": "<form><div class=menu>{links}</div><div id=content>{title}{start}{rest}</div></form>",
    "all in the body": "<body><div>{links}</div>{title}{start}{rest}<div class=footer>{blurb}</div>",
}


@pytest.fixture(scope="module")
def forest(spark):
    return fit_extractor(generate_synthetic_pages(spark, NUM_SYNTHETIC_PAGES))


def extract_texts(spark, forest, pages):
    pages_df = create_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [
        text
        for _, text in rows_of(
            extract_main_text(with_conflicting_columns(pages_df), forest).select(
                "page_id", "text"
            )
        )
    ]


def test_extracts_only_article_text_from_handwritten_layouts(spark, forest):
    texts = extract_texts(
        spark, forest, [layout.format(**PARTS) for layout in LAYOUTS.values()]
    )
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(
        LAYOUTS, "\n\n".join([TITLE, FIRST, SHORT, SECOND, THIRD])
    )


def test_exact_match_rate_on_held_out_layouts(spark, forest):
    pages = [Layout(seed).page() for seed in range(10**6, 10**6 + 400)]
    texts = extract_texts(spark, forest, [page["html"] for page in pages])
    assert (
        np.mean([text == page["main_text"] for text, page in zip(texts, pages)]) > 0.88
    )


def test_extracts_article_element_from_sample_pages(spark, forest, medium_source):
    def extract_article_text(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages_df = read_table(spark, medium_source, "pages")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in rows_of(pages_df)
    ]
    assert rows_of(extract_main_text(pages_df, forest)) == expected


def test_handles_edge_case_pages(spark, forest):
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><script>let p = '<p>no</p>'</script><footer>Imprint</footer>": "",
        "just words 😀": "just words 😀",
        "<div>" * 5000 + FIRST: FIRST,
        "<article>" + f"<p>{FIRST}" * 5000: "\n\n".join([FIRST] * 5000),
    }
    assert (
        extract_texts(spark, forest, [*expected, *expected]) == [*expected.values()] * 2
    )
    assert extract_texts(spark, forest, []) == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(generate_synthetic_pages(spark, 0))


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        ("<p> a &amp;lt; b&#33;\n\t&#x1F600;&nbsp;c </p>", ["a &lt; b! 😀 c"]),
        (
            "<p>in<b>line</b> one<br>two<br> <br>three<p>four</div></b>",
            ["inline one two", "three", "four"],
        ),
        (
            "<title>no</title><style>p{}</style><!-- <p>no --><![if x]>1 < 2<svg><text>no</text></svg>",
            ["1 < 2"],
        ),
        (
            "<div hidden><div>no</div>no</div><p style='display: none'>no</p><svg/>yes",
            ["yes"],
        ),
        ("<div><button>never closed</div><p>yes", ["yes"]),
    ],
)
def test_parses_visible_text_from_malformed_html(page, runs):
    assert list(filter(None, parse_pages([page]).texts)) == runs


@pytest.mark.parametrize("seed", range(30))
def test_select_content_nodes_finds_optimal_consistent_selection(seed):
    rng = random.Random(seed)
    parents = [0, *(rng.randrange(node) for node in range(1, 9))]
    log_odds = [rng.gauss(0, 1) for _ in range(9)]

    def is_consistent(mask):
        parents_of_selected = {parents[node] for node in range(1, 9) if mask[node]}
        return all(mask[node] == (node in parents_of_selected) for node in parents)

    valid_masks = filter(is_consistent, itertools.product([False, True], repeat=9))
    assert tuple(select_content_nodes(parents, log_odds)) == max(
        valid_masks, key=lambda mask: np.dot(mask, log_odds)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] + features[:, 2] > 1.2)
    assert (
        np.mean(
            (fit_forest(features[:5000], labels[:5000]).log_odds(features[5000:]) > 0)
            == labels[5000:]
        )
        > 0.95
    )
