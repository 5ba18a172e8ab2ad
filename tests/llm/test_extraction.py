"""Tests for HTML block parsing, the CRF, and main-text extraction from unseen pages."""

import html
import math
import random
import re
from itertools import product

import numpy as np
import pytest

from boxwright.llm.crf import LabelledSequence, Crf, NegativeLogLikelihood
from boxwright.llm.extraction import extract_main_text, fit_extractor, extract_page_text
from boxwright.llm.html_blocks import (
    block_features,
    block_transition_types,
    block_labels,
    parse_leaf_blocks,
)
from boxwright.llm.html_layouts import SyntheticPage
from boxwright.llm.queries import page_main_texts
from tests.llm.corpus import prose, sample_dir, read_sample_table
from tests.support.made_up import frame


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        spark.read.parquet(f"{sample_dir()}/pages.parquet").filter("page_id < 100")
    )


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<P>a<B>b</B> <i>c<br/>d<p>e</p></p></b>f", ["ab c d", "e", "f"]),
        ("a<script>if (1<2) '</p>'</SCRIPT >b<!-- <p> -->c<style>p{}</style>", ["abc"]),
        (
            "<p title='a>b' x=\"<p>\">1 < 2 &amp;lt; &#x41;&copy;&nbsp;z",
            ["1 < 2 &lt; A©\xa0z"],
        ),
        (
            "<title>t</title><ul><li> a\n\t b<li>c</ul>d<div class='cut",
            ["a b", "c", "d"],
        ),
        (
            "a&#" + "9" * 5000 + ";<!-- never closed <p>b",
            ["a\N{REPLACEMENT CHARACTER}"],
        ),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + '<a x="' * 50_000, ["deep"]),
        ("<p>un<my-mark>break</my-mark>able<o:p>!</o:p></p>", ["unbreakable!"]),
    ],
    ids=[
        "unclosed",
        "unseen",
        "references",
        "cut off",
        "huge number",
        "deep",
        "unknown tags",
    ],
)
def test_parses_blocks_from_malformed_html(markup, texts):
    assert [block.text for block in parse_leaf_blocks(markup)] == texts


def test_viterbi_loss_and_gradient_match_brute_force():
    rng = random.Random(0)
    sequences = [
        LabelledSequence(
            [rng.sample("abcde", 2) for _ in range(length)],
            rng.choices([0, 1], k=length),
            rng.choices([False, True], k=length),
        )
        for length in (1, 2, 7, 8)
    ]
    objective = NegativeLogLikelihood(sequences)
    parameters = np.random.default_rng(0).normal(size=objective.size)
    weights, transitions = objective.unpack(parameters)
    crf = Crf(dict(zip(objective.names, weights.tolist())), transitions.tolist())
    expected_loss = 0
    for features, transition_types, true_labels in sequences:
        scores = {
            labels: sum(
                crf.weights[n]
                for names, label in zip(features, labels)
                for n in names
                if label
            )
            + sum(
                crf.transitions[t][a][b]
                for t, a, b in zip(transition_types[1:], labels, labels[1:])
            )
            for labels in product([False, True], repeat=len(true_labels))
        }
        assert tuple(crf.viterbi(features, transition_types)) == max(
            scores, key=scores.get
        )
        expected_loss += (
            math.log(sum(map(math.exp, scores.values()))) - scores[tuple(true_labels)]
        )
    loss, gradient = objective.loss(parameters)
    perturbed_losses = [
        objective.loss(parameters + step)[0] for step in 1e-6 * np.eye(objective.size)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_gradient_includes_all_transitions_of_long_sequence():
    objective = NegativeLogLikelihood(
        [LabelledSequence([["a"]] * 500, [1] * 500, [True] * 500)]
    )
    _, transition_gradient = objective.unpack(
        objective.loss(np.zeros(objective.size))[1]
    )
    assert transition_gradient[1, 1, 1] == pytest.approx(499 / 4 - 499)


def article_of(page):
    article = re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
    return " ".join(html.unescape(article).split())


def test_extracts_exact_article_from_held_out_sample_pages(model):
    for page in read_sample_table("pages").query("page_id >= 100").html:
        assert extract_page_text(page, model) == article_of(page)


def test_page_main_texts_returns_every_article(spark):
    pages = read_sample_table("pages")
    texts = list(map(article_of, pages.html))
    expected = zip(pages.page_id, pages.url, texts, map(len, texts))
    assert sorted(page_main_texts(spark, sample_dir()).collect()) == sorted(expected)


# Synthetic pages with layouts that do not appear in the training data.
FIRST, SECOND, NOISE = (
    " ".join(prose(n, 45 - 10 * n)).capitalize() + "." for n in range(3)
)
ARTICLE_HTML = f"<h1>The headline</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND} <a href=/x>See this</a></p>"
NAV_LINKS_HTML = "<a href=/>Home</a> | <a href=/a>About us</a>"


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div id=cookie-bar><p>{NOISE}</div>
        <main><article>{ARTICLE_HTML}<aside><p>{NOISE}</aside><div class="adSlot">Buy now!</div>
        <form><label>Mail</label><button>Go</button></form></article>
        <section id=comments><article><p>{NOISE}</article></section></main>
        <footer>{NOISE}</footer>""",
        f"""<body class=has-sidebar><div id=top-menu>{NAV_LINKS_HTML}</div>
        <div class=entry-content>{ARTICLE_HTML}</div>
        <div class=comment-list><div class=comment-content><p>{NOISE}</div></div>
        <div id=sidebar><h3>Also</h3><p>{NOISE}</div><div id=footer>&copy; Site</div>""",
        f"<table><tr><td>{NAV_LINKS_HTML}<tr><td>{ARTICLE_HTML}<tr><td>&copy; Site, {NAV_LINKS_HTML}</table>",
    ],
    ids=["semantic tags", "class names", "bare table"],
)
def test_extracts_article_from_unseen_layouts(model, page):
    assert (
        extract_page_text(page, model) == f"The headline {FIRST} More {SECOND} See this"
    )


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "classes",
    [
        "post has-comments",
        "post category-legal",
        "post category-social tag-search",
        "post promo",
    ],
)
def test_misleading_css_class_does_not_drop_article(model, tag, classes):
    comments = f"<div class=comments><article class=comment><p>{NOISE}</article></div>"
    article = f'<{tag} class="{classes}">{ARTICLE_HTML}{comments}</{tag}>'
    page = f"<nav>{NAV_LINKS_HTML}</nav>{article}<footer>{NOISE}</footer>"
    assert (
        extract_page_text(page, model) == f"The headline {FIRST} More {SECOND} See this"
    )
    assert (
        extract_page_text(f'<article class="{classes}"><p>{FIRST}</article>', model)
        == FIRST
    )


def test_block_accuracy_on_held_out_layouts(model):
    is_correct = []
    for seed in range(10_000, 10_200):
        blocks = parse_leaf_blocks(SyntheticPage([FIRST, SECOND, NOISE], seed).page())
        predicted = model.viterbi(
            block_features(blocks), block_transition_types(blocks)
        )
        is_correct += [a == b for a, b in zip(predicted, block_labels(blocks) or [])]
    assert np.mean(is_correct) > 0.95


def test_manual_labels_override_semantic_tags(spark):
    page = "<article><p>teaser {0}</article><aside data-main><dl><dd>story {0}</dl></aside>"
    model = fit_extractor(
        frame([(page.format(n),) for n in range(20)], "html STRING"), layouts=0
    )
    assert extract_page_text(page.format("new"), model) == "story new"


def test_handles_null_empty_and_long_pages(spark, model):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = [(None, 1), ("", 1), ("<script>x", None), (long_page, 2), (long_page, 2)]
    extracted = extract_main_text(frame(rows, "html STRING, text INT"), model).collect()
    assert [row.text for row in extracted] == ["", "", ""] + [
        " ".join([FIRST] * 5000)
    ] * 2
