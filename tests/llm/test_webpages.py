"""Tests for HTML block parsing, CRF inference against brute force, and extraction on held-out pages."""

import html
import re
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from promptmill.llm import jobs
from promptmill.llm.webpages.blocks import parse_page
from promptmill.llm.webpages.crf import ChainModel, Step, compute_marginals
from promptmill.llm.webpages.examples import generate_example_pages
from promptmill.llm.webpages.extraction import (
    default_extractor,
    extract_main_text,
    fit_extractor,
    extract_main_blocks,
)
from tests.llm.support import make_random_text, with_conflicting_columns
from tests.support.helpers import assert_rows_equal, records

# Synthetic pages with layouts that the built-in examples do not cover.
FIRST, SECOND, OTHER = (make_random_text(seed, 40) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main>{ARTICLE_HTML}</main><aside><p>{OTHER}</aside><footer>{OTHER}</footer>",
    f"<div class='topNav'>{NAV_LINKS_HTML}</div><div class='entry-content'>{ARTICLE_HTML}</div><div id=comments>{f'<p>{OTHER}' * 9}",
    f"<article>{ARTICLE_HTML}<section class='comment-list'><article><p>{OTHER}</article></section></article>",
    f"<body class=has-sidebar><form><div class=cookie-bar>{OTHER}</div><div class=post>{ARTICLE_HTML}</div></form>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; Site <a href=/>Terms</a></div>",
    f"<div role=main>{ARTICLE_HTML}<div class='ad-slot'>Buy now.</div><form><label>Your address</label></form></div>",
    f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<div style='display: none'>{OTHER}</div>",
    f"<table><tr><td class=menu>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td class=footer>{OTHER}</table>",
]


def test_page_texts_returns_article_text(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in records(sample_dir, "pages")
    ]
    assert_rows_equal(
        jobs.page_texts(spark, sample_dir), [(*page, len(page[2])) for page in pages]
    )


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_only_main_content_from_unseen_layouts(page):
    assert extract_main_blocks(default_extractor(), page) == [
        "Title",
        FIRST,
        "Part",
        SECOND,
    ]


def test_fitted_extractor_is_accurate_on_held_out_pages(spark):
    train_df = spark.createDataFrame(
        [*generate_example_pages(400, 1), (None, None), ("", "")], ["html", "main_text"]
    )
    model = fit_extractor(train_df, max_pages=300)
    assert (
        fmean(
            "\n".join(extract_main_blocks(model, page)) == expected
            for page, expected in generate_example_pages(200, 2)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt;&nbsp;&#233;&amp;amp;",
            ["ab c d", "<e> é&amp;"],
        ),
        (
            "<title>t</title>a<script>x='</p>'</script>b<!-- <p>c --><style>p{}</style>",
            ["ab"],
        ),
        ("<div>a<div>b</div>c</div></div></span>d<![if x]>e", ["a", "b", "c", "de"]),
        ("<p title='a>b'>c<svg><title>d</title></svg><button>e</button>", ["c"]),
    ],
)
def test_blocks_contain_only_visible_text(markup, texts):
    assert [block.text for block in parse_page(markup).blocks] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- ]] / = ' &# ; x p a li svg div script body html".split()
            + [" "]
        )
    )
)
def test_extraction_handles_malformed_html(fragments):
    assert all(extract_main_blocks(default_extractor(), "".join(fragments)))


def test_extraction_preserves_rows_for_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        f"<article><p>{FIRST}": FIRST,
        "<article>" + f"<div><p>{FIRST}" * 5000: " ".join([FIRST] * 5000),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(page, 1) for page in cases] * 2, "html string, text int"
        )
    )
    assert_rows_equal(
        extract_main_text(pages_df).select("text"),
        [(text,) for text in cases.values()] * 2,
    )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    joined = rng.integers(2, size=6)
    paths = np.array(list(product((0, 1), repeat=6)))
    path_scores = [
        path @ scores
        + sum(transitions[j, a, b] for j, (a, b) in zip(joined[1:], pairwise(path)))
        for path in paths
    ]

    model = ChainModel(dict(zip("abcdef", scores.tolist())), transitions.tolist())
    assert (
        model.decode(list(map(Step, "abcdef", map(bool, joined))))
        == paths[np.argmax(path_scores)].tolist()
    )
    node_marginals, edge_marginals = compute_marginals(
        np.tile(scores, 2), transitions[np.tile(joined, 2)], np.tile(np.arange(6), 2)
    )
    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    assert node_marginals[:, 1] == pytest.approx(np.tile(path_probs @ paths, 2))
    assert edge_marginals[7:, 0, 1] == pytest.approx(
        path_probs @ (paths[:, 1:] > paths[:, :-1])
    )
