import html
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm import boosting, extraction, layouts
from tests.llm.site_designs import PAGE_TEMPLATES, render_page
from tests.llm.support import PAGE_SCHEMA, generate_text, table
from tests.support import collect_tuples

ONE, TWO, OTHER = (generate_text(seed, 40) for seed in range(3))

HANDWRITTEN_PAGES = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><h1>Title</h1>
        <p>{ONE}<aside>{OTHER}</aside><p>{TWO}</p><footer>Filed under news</footer></article>
        <section id=comments><article><p>{OTHER} {OTHER}</p></article></section></main><footer>{OTHER}</footer>""",
    "class names": f"""<div class="cookie-notice">{OTHER}<button>OK</button></div><div id=wrap class=has-sidebar>
        <div class="postContent"><h1>Title</h1><p>{ONE}</p><div class="ad-slot">{OTHER}</div><p>{TWO}</p></div>
        <div class=sidebar><p>{OTHER}</p></div></div><form><label>Mail</label><p>{OTHER}</p></form>""",
    "no hints": f"""<div><a href=/>Home</a> | <a href=/a>About us</a></div><div><h1>Title</h1><p>{ONE}<p>{TWO}</div>
        <div><ul><li><a href=/1>Imprint</a><li><a href=/2>Privacy</a></ul></div>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.fit_extractor(layouts.generate_synthetic_pages(spark))


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_labels_under_parent_constraint(nodes):
    parents = [draw % (node + 1) for node, (draw, _) in enumerate(nodes)]
    log_odds = [score for _, score in nodes]
    labelings = product([False, True], repeat=len(nodes))
    feasible = [
        labels
        for labels in labelings
        if all(labels[node] <= labels[parent] for node, parent in enumerate(parents))
    ]
    actual = tuple(extraction.decode(parents, log_odds))
    assert actual in feasible and np.dot(actual, log_odds) == max(
        np.dot(labels, log_odds) for labels in feasible
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(2).random((3, 4000), np.float32)
    labels = (features[0] > 0.3) != (features[2] > 0.6)
    trees = boosting.fit_trees(features[:, :3000], labels[:3000], count=20, depth=3)
    assert (
        (boosting.predict_log_odds(trees, features[:, 3000:]) > 0) == labels[3000:]
    ).mean() > 0.95


@pytest.mark.parametrize("page", HANDWRITTEN_PAGES.values(), ids=HANDWRITTEN_PAGES)
def test_extracts_article_without_boilerplate(extractor, page):
    assert extractor.extract([page]) == [f"Title\n{ONE}\n{TWO}"]


@pytest.mark.parametrize("design", PAGE_TEMPLATES.values(), ids=PAGE_TEMPLATES)
def test_exact_match_rate_on_common_site_layouts(extractor, design):
    pages, main_texts = zip(*(render_page(design, seed) for seed in range(100)))
    assert (
        sum(
            actual == expected
            for actual, expected in zip(extractor.extract(pages), main_texts)
        )
        >= 90
    )


def test_preserves_inline_elements_with_boilerplate_hints_inside_text_blocks(extractor):
    page = f"""<article><h1>Title</h1><div>{ONE} <span class=tags>a</span> <share-count>b</share-count></div>
        <pre><span class=comment># c</span> d</pre><span class=ad><span>{OTHER}</span> buy</span><p>{TWO}</article>"""
    assert extractor.extract([page]) == [f"Title\n{ONE} a b\n# c d\n{TWO}"]


def test_decodes_entities_normalizes_whitespace_and_strips_markup(extractor):
    page = """<title>No</title><style>p{}</style><article><p> a &amp;\n<b>b</b>c&nbsp;&#x1F33D;<br>d <!-- no -->
        <script>var t="</p>no";</script><![odd]><p></p><ul><li>one<li>two &lt;p&gt;</ul></article>"""
    assert extractor.extract([page]) == ["a & bc \U0001f33d d\none\ntwo <p>"]


def test_block_precision_and_recall_on_held_out_layouts(spark, extractor):
    pages, main_texts = zip(
        *collect_tuples(layouts.generate_synthetic_pages(spark, 200, first_seed=10**6))
    )
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.splitlines()
        }
        for texts in (extractor.extract(pages), main_texts)
    )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_extracts_exact_article_text_from_sample_pages(extractor, data_root):
    def parse_article(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pd.read_parquet(data_root / "sf0.1" / "pages.parquet").html.tolist()
    assert (
        sum(
            actual != parse_article(page)
            for actual, page in zip(extractor.extract(pages), pages)
        )
        == 0
    )


def test_handles_edge_case_pages(spark, extractor):
    long_page, nested_page = (
        "<article>" + f"<p>{ONE}" * 8000,
        "<div>" * 20_000 + "&#" + "9" * 5000,
    )
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<article><p>\U0001f33d")] * 2,
        (3, "u", long_page),
        (4, "u", nested_page),
    ]
    actual = collect_tuples(
        extraction.extract_main_text(table(spark, rows, PAGE_SCHEMA), extractor)
    )
    assert actual[:4] == [
        (1, None, "", 0),
        (None, "u", "", 0),
        *[(2, "u", "\U0001f33d", 1)] * 2,
    ]
    assert actual[4][3] == 8000 * (len(ONE) + 1) - 1 and len(actual) == 6
    assert (
        collect_tuples(
            extraction.extract_main_text(table(spark, [], PAGE_SCHEMA), extractor)
        )
        == []
    )
