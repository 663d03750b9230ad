"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moonledger.llm.html_extraction import (
    ContentModel,
    Forest,
    extract_main_text,
    fit_content_model,
    label_by_markup,
    with_main_text,
)
from moonledger.llm.html_tree import marked_regions, parse_page
from moonledger.llm.queries import page_main_texts
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

LAYOUTS = {
    "semantic": """<header><h1>{short}</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}
        <div class="ad-slot">{long}</div><section id="comments"><article><p>{long}</p></article></section></article>
        </main><aside><p>{long}</p></aside><form><label>{short}</label><input></form><footer>{short}</footer>""",
    "classes": """<div class="cookieNotice">{long}</div><div id="menu">{menu}</div><div class="page has-sidebar">
        <div class="post"><div class="post-header"><h1>{title}</h1></div>{body}<div class="share">{menu}</div></div>
        <div class="sidebar"><p>{long}</p></div></div><div class="comment"><div class="content">{long}</div></div>""",
    "wrapped in a form": "<form><div>{menu}</div><article><h1>{title}</h1>{body}</article><p>{short}</form>",
    "teasers": """<div class="sidebar-layout"><article><h1>{title}</h1>{body}<article>{long}</article></article>
        <article><h3>{short}</h3><p>{long}</article></div>""",
    "no hints": "<div class=x1>{menu}</div><div class=x2><h1>{title}</h1>{body}</div><div class=x3>{short}</div>",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<tr><td>{short}</table>",
}


def page(layout, seed):
    """Generate a page from a layout template and return its HTML and expected main text."""
    rng = random.Random(seed)
    title, *paragraphs = (
        generate_text(rng.random(), num_words)
        for num_words in (5, 60, 3, rng.randint(20, 90))
    )
    parts = {
        "title": title,
        "body": "".join(f"<p>{paragraph}" for paragraph in paragraphs) + "</p>",
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/">{generate_text(rng.random(), 2)}</a>' for _ in range(6)
        )
        + "</ul>",
        "short": generate_text(rng.random(), 6),
        "long": generate_text(rng.random(), 150),
    }
    return (
        f"<html><head><title>{title}</title></head><body>{layout.format(**parts)}",
        " ".join([title, *paragraphs]),
    )


def pages(spark, rows):
    return documents(spark, rows).toDF("page_id", "html")


@pytest.fixture(scope="module")
def model(spark):
    crawl = pages(
        spark, [(seed, page(LAYOUTS["semantic"], seed)[0]) for seed in range(30)]
    )
    return fit_content_model(label_by_markup(crawl))


def main_text(markup, model):
    return extract_main_text(pa.array([markup]), model)[0].as_py()


def test_sum_product_matches_brute_force_enumeration(model):
    trees = [
        parse_page("<div><p>a</p>b<ul><li><a>c</a></ul></div>"),
        parse_page(""),
        parse_page("d"),
    ]
    forest = Forest(trees, map(marked_regions, trees))
    weights = np.random.default_rng(0).normal(
        size=model.node_weights.size + model.edge_weights.size
    )
    states = np.array(list(itertools.product([0.0, 1.0], repeat=len(forest.parents))))
    counts = np.array(
        [
            forest.expected_counts(state, np.column_stack([state, state]))
            for state in states
        ]
    )
    potentials = np.exp(counts @ weights)

    marginals, conditionals, log_partition = forest.sum_product(
        ContentModel.from_vector(weights)
    )
    assert log_partition == pytest.approx(np.log(potentials.sum()))
    assert marginals == pytest.approx(potentials @ states / potentials.sum())
    assert forest.expected_counts(marginals, conditionals) == pytest.approx(
        potentials @ counts / potentials.sum()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_model_generalizes_to_unseen_pages_and_layouts(model, layout):
    for markup, expected in (page(LAYOUTS[layout], seed) for seed in range(100, 120)):
        assert main_text(markup, model) == expected


def test_training_on_manual_labels_overrides_prior(spark):
    def make_example_excluding_title(seed):
        markup, text = page(LAYOUTS["no hints"], seed)
        return markup, text.split(" ", 5)[5]

    labelled = spark.createDataFrame(
        [make_example_excluding_title(seed) for seed in range(20)],
        "html string, main_text string",
    )
    trained = fit_content_model(labelled)
    prior = fit_content_model(labelled.limit(0))
    for markup, expected in map(make_example_excluding_title, range(100, 110)):
        assert main_text(markup, trained) == expected != main_text(markup, prior)


@pytest.mark.parametrize(
    ("inner", "expected"),
    [
        ("<p>a &amp; b &#233;&#x1F642; &lt;i&gt; &amp;amp;", "a & b é🙂 <i> &amp;"),
        (
            "<p>  un<b>bro</b>ken\n\t line<br>break </p><p></p><P>next",
            "unbroken line break next",
        ),
        (
            "<p>x<script>var t='</p><p>no';</script><style>p{}</style><!-- <p>no --> y",
            "x y",
        ),
        ("<p title='a > b'>1 < 2 <a href=/x/>linked</a> <![odd[ x ]]>", "1 < 2 linked"),
        (
            "<p hidden>no<p>yes<span style='display: none'>no</span><svg/><button>no</button>",
            "yes",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table><h2 id=search>Search</h2>",
            "one two 3 4 Search",
        ),
        (
            "<p>see:</p><p><a href=x>a link</a></p><pre><span class=comment>kept</span></pre>",
            "see: a link kept",
        ),
    ],
)
def test_extracts_visible_article_text(model, inner, expected):
    assert (
        main_text(f"<nav>menu</nav><article>{inner}</article><footer>end", model)
        == expected
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "p li td tr a b div article nav svg script x-ad br body".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} hidden>", f"<{tag} a='", f"<{tag}/>"]
            )
        )
        | st.sampled_from(
            ["text", " ", "<", "<!--", "&#99999999;", "&#" + "1" * 5000, "'>"]
        )
    ).map("".join)
)
def test_normalizes_whitespace_for_arbitrary_markup(model, markup):
    text = main_text(markup, model)
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(0, 300_000)
    cases = {
        (1, None): "",
        (2, ""): "",
        (3, "<nav><a>only a menu</a></nav>"): "",
        (
            None,
            "Bare text, with no markup at all.",
        ): "Bare text, with no markup at all.",
        (5, f"<article>{'<div>' * 5000}<p>{long_text}"): long_text,
    }
    crawl = with_clashing_columns(pages(spark, [*cases, *cases])).selectExpr(
        "*", "0 AS text"
    )
    expected = sort_rows([(page_id, text) for (page_id, _), text in cases.items()] * 2)
    assert (
        collect_sorted_tuples(with_main_text(crawl, model), "page_id", "text")
        == expected
    )
    assert with_main_text(
        crawl.limit(0), fit_content_model(label_by_markup(crawl.limit(0)))
    ).isEmpty()


def test_query_extracts_articles_from_sample_pages(spark, data_root):
    expected = []
    for row in pq.read_table(data_root / "sf0.01/pages.parquet").to_pylist():
        article = row["html"].partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(
        page_main_texts(spark, str(data_root / "sf0.01"))
    ) == sort_rows(expected)
