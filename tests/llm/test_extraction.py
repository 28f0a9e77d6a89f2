"""All HTML pages in this module, including the malformed ones, are synthetic test data."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import tree_model
from skyledger.llm.dom import parse_html
from skyledger.llm.extraction import fit_extraction_model, with_main_text
from skyledger.llm.page_features import build_forest
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import with_conflicting_columns, words


def page(seed):
    rng = random.Random(seed)

    def random_text(max_words):
        return " ".join(words(rng.random(), rng.randint(2, max_words)))

    def make_element(tag, name, inner_html, probability=1.0):
        opening_tag = (
            rng.choice([tag, f'div class="{name}"']) if tag else f'div id="{name}"'
        )
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>" * (
            rng.random() < probability
        )

    title = random_text(8)
    paragraphs = [random_text(50) for _ in range(rng.randint(1, 6))]
    body = "".join(
        f"<p>{text}</p>{make_element(None, 'advert', random_text(20), 0.2)}"
        for text in paragraphs
    )
    elements = [
        make_element(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4)),
            0.8,
        ),
        make_element("article", "post", f"<h1>{title}</h1>{body}"),
        make_element(
            None,
            "comments",
            "".join(f"<div><p>{random_text(60)}</p></div>" for _ in range(3)),
            0.5,
        ),
        make_element("aside", "sidebar", f"<p>{random_text(30)}</p>", 0.5),
        make_element("footer", "footer", random_text(20), 0.8),
    ]
    return "".join(elements), "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    return fit_extraction_model(
        make_dataframe(
            spark, "html string, text string", [*map(page, range(150)), (None, "x")]
        ),
        120,
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n\tb <b>c</b>d &amp;&#x41; &lt;p&gt; </p><P>e<br>f",
            ["a b cd &A <p>", "e", "f"],
        ),
        (
            '<title>t</title><script>x = "</p><p>"</SCRIPT ><!-- <p>no --><a title="a>b">1 < 2</a>',
            ["1 < 2"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul></div>d", ["a", "b", "c", "d"]),
        (
            '<p hidden>a<p style="display: none">b<p class="hidden-xs">c<button>d</button><svg/>e',
            ["ce"],
        ),
        ("<p>&nbsp;</p><p>a&nbsp;b &#" + "9" * 5000 + ";<div cut", ["a\xa0b �"]),
        ("a<style>never closed", ["a"]),
    ],
)
def test_parse_html_extracts_text_blocks(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*'<>/"= x', "&#", "<!--", "<p>", "</p>", "<li>", "<td>", "<a>", "</a>"]
        )
    )
)
def test_arbitrary_markup_parses_to_tree_with_finite_features(fragments):
    nodes = parse_html("".join(fragments))
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])
    assert np.isfinite(build_forest([nodes, nodes]).features).all()


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    forest = tree_model.Forest(
        parents, np.array([0, 1, 1, 2, 2, 0, 1]), rng.normal(size=(7, 3))
    )
    weights = rng.normal(size=(3, 6))
    potentials = np.zeros((7, 3, 3))
    potentials[:, tree_model.PARENT_STATES, tree_model.CHILD_STATES] = np.exp(
        forest.features @ weights
    )
    content_mass, total_mass = np.zeros(7), 0.0
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        weight = potentials[
            np.arange(7), np.append(states, tree_model.WRAPPER)[parents], states
        ].prod()
        content_mass = content_mass + weight * (states == tree_model.CONTENT)
        total_mass = total_mass + weight
    assert np.allclose(
        tree_model.compute_content_marginals(forest, weights), content_mass / total_mass
    )
    assert np.isclose(
        tree_model.compute_pair_marginals(forest, weights)[1], np.log(total_mass)
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    pages_df = make_dataframe(
        spark, "html string, expected string", map(page, range(1000, 1200))
    )
    assert (
        with_main_text(pages_df, model)
        .filter("text <> expected OR n_chars <> length(expected)")
        .count()
        <= 2
    )


def test_edge_cases(spark, model):
    paragraphs = [f"paragraph number {i} of a very long page" for i in range(20_000)]
    long_page = "<article><h1>Long 😀</h1><p>" + "<p>".join(paragraphs)
    cases = [(None, ""), ("", ""), page(7), page(7), ("<div>" * 5000, "")]
    cases += [(long_page, "\n".join(["Long 😀", *paragraphs]))]
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, "html string, text string", [(html, "mine") for html, _ in cases]
        )
    )
    assert_same_rows(
        with_main_text(pages_df, model).select("text", "n_chars"),
        [(text, len(text)) for _, text in cases],
    )
    assert (
        to_sorted_rows(
            with_main_text(pages_df.limit(0), fit_extraction_model(pages_df.limit(0)))
        )
        == []
    )
