"""Tests for main text extraction. All HTML pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.html_tree import parse_page
from starloom.llm.main_text import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from starloom.llm.tree_model import Forest, TreeModel, sum_product
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_rows

LABELLED_SCHEMA = "html string, main_text string"
MARKUP = "<p> </p> <div> </div> <li> <td> <tr> <a> <b> </b> <h1> <h2> <button>".split()
MARKUP += [
    "<script>",
    "<svg>",
    "<p hidden>",
    "<!--",
    "<![x",
    "&#xD800;",
    "&#",
    "<",
    ">",
    "word.",
]


def page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(max_words: int) -> str:
        return generate_text(rng.getrandbits(30), rng.randint(1, max_words))

    title = make_text(8)
    blocks = [
        f"{make_text(rng.choice([3, 90]))}."
        for _ in range(paragraphs or rng.randint(1, 8))
    ]
    menu = "".join(
        f"<li><a href='/'>{label}</a>" for label in (make_text(2), title, make_text(2))
    )
    body = [f"<p>{block}</p>" for block in blocks]
    body.insert(
        rng.randint(0, len(body)),
        f"<div class='inlineAd'><p>{make_text(40)}.</p></div>",
    )
    sections = [
        f"<article><h1>{title}</h1>{''.join(body)}</article>",
        f"<nav><ul>{menu}</ul></nav>",
        f"<aside><p>{make_text(90)}.</p></aside>",
        f"<div id='comments'>{f'<p>{make_text(90)}.</p>' * (paragraphs or 3)}</div>",
    ]
    rng.shuffle(sections)
    return f"<body>{''.join(sections)}<footer>{make_text(20)}</footer>", "\n\n".join(
        [title, *blocks]
    )


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    rows = [
        *map(page, range(96)),
        page(0),
        (None, "no page"),
        ("<p>no label", None),
        ("", ""),
    ]
    return train_extractor(make_df(spark, LABELLED_SCHEMA, rows))


def test_sum_product_matches_brute_force_marginals():
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    rng = np.random.default_rng(0)
    nodes = np.arange(8)
    node_scores = rng.normal(size=(8, 2))
    edge_scores = rng.normal(size=(8, 2, 2))
    node_marginals = np.zeros((8, 2))
    edge_marginals = np.zeros((8, 2, 2))
    for labels in map(np.array, product([0, 1], repeat=8)):
        edge_index = nodes, labels[parents], labels
        weight = np.exp(
            node_scores[nodes, labels].sum() + edge_scores[edge_index][depths > 0].sum()
        )
        node_marginals[nodes, labels] += weight
        edge_marginals[edge_index] += weight * (depths > 0)
    actual = sum_product(Forest(parents, depths), node_scores, edge_scores)
    assert actual[0] == pytest.approx(node_marginals / node_marginals[0].sum())
    assert actual[1] == pytest.approx(edge_marginals / node_marginals[0].sum())


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a &amp;\n\tb&#233;<b>c</b>&nbsp;d <br>e", ["a & béc d e"]),
        (
            "<title>t</title><script>x = '</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<p><b>b<p>c</div>d</span><hr>e", ["a", "b", "c", "d", "e"]),
        ("<p hidden>a<p>b<i style='display: none'>c</i><button><p>d</button>e", ["be"]),
        ("<table><tr><td>a<td>b<tr><td>&lt;c&gt;</table>", ["a", "b", "<c>"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [text for text in parse_page(html).texts if text] == blocks


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(MARKUP)).map("".join))
def test_handles_arbitrary_markup(model, html):
    (text,) = predict_main_texts([html], model)
    assert text.encode().decode() == text.strip()


def test_extracts_articles_from_unseen_pages(spark, model):
    cases = [*map(page, range(1000, 1060)), page(7, paragraphs=3000), page(1000)]
    cases += [(None, ""), ("", "")]
    pages_df = with_conflicting_columns(
        make_df(spark, "html string, text string", cases)
    )
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns
    assert collect_rows(extracted_df.select("html", "text")) == cases
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_handles_deeply_nested_html(model):
    html, article = page(2000)
    assert predict_main_texts([html.replace("<body>", "<div>" * 3000)], model) == [
        article
    ]


def test_empty_input_yields_empty_predictions_and_no_rows(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    untrained_model = train_extractor(empty_df)
    assert predict_main_texts([page(1)[0]], untrained_model) == [""]
    assert extract_main_text(empty_df, untrained_model).count() == 0
