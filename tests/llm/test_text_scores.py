"""Quality, toxicity and page text: learned on small made-up texts."""

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm.jobs import document_quality, document_toxicity
from spendlens.llm.main_text import extract, fit_weights, main_text
from spendlens.llm.quality import fit_additive
from spendlens.llm.toxicity import TABLE_BITS, SpanTagger, fit_tagger, marginals, word_features
from spendlens.llm.words import blocks


def _held_out_errors(scores, labels, label):
    rows = scores.join(labels.filter(f"{label} is not null"), "doc_id").filter("held_out").toPandas()
    return rows[rows[label] == 1], rows[rows[label] == 0]


def test_quality_on_held_out_documents(spark, data_root):
    scores = document_quality(spark, f"{data_root}/sf0.01")
    good, bad = _held_out_errors(scores, spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "quality")
    assert (good.predicted == 1).mean() > 0.95
    assert (bad.predicted == 0).mean() > 0.7


def test_toxicity_on_held_out_documents(spark, data_root):
    scores = document_toxicity(spark, f"{data_root}/sf0.1")
    toxic, clean = _held_out_errors(scores, spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "toxic")
    assert (toxic.predicted == 1).mean() > 0.8
    assert (clean.predicted == 0).mean() > 0.95


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit_additive(x, y)
    assert ((model.score(x) > 0.5) == y).mean() > 0.9


def test_additive_model_with_one_label_or_no_rows():
    assert (fit_additive(np.ones((4, 2)), np.ones(4)).score(np.ones((1, 2))) > 0.8).all()
    assert fit_additive(np.zeros((0, 2)), np.zeros(0)).score(np.ones((1, 2))).tolist() == [0.5]


def test_marginals_equal_brute_force():
    scores, moves = np.array([[0.3, -1.0, 0.7]]), np.array([[0.1, -0.4], [0.2, 0.9]])
    weight = {}
    for path in np.ndindex(2, 2, 2):
        total = sum(scores[0, t] for t in range(3) if path[t])
        weight[path] = np.exp(total + moves[path[0], path[1]] + moves[path[1], path[2]])
    expected = [sum(w for p, w in weight.items() if p[t]) / sum(weight.values()) for t in range(3)]
    tags, changes = marginals(scores, np.array([3]), moves)
    assert np.allclose(tags[0], expected)
    assert np.isclose(changes.sum(), 2)


def test_tagger_with_one_label_gives_the_base_rate():
    tagger = fit_tagger(pa.array(["a b", "c"]), np.zeros(2))
    block = next(blocks(pa.array(["a b", ""])))
    scores = tagger.score(tagger.tag(block), block.bounds)
    assert (scores < 0.3).all()


# Made up for the test.
PAGE = """<html><head><title>T</title></head><body><nav><a>Home page</a></nav><div class="cookie-notice">We use many
cookies on all our pages</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
 text.<br>Next line</p><div class="ad">Buy this now</div><ul><li>One</li></ul></article><div id="comments">I like this
article very much indeed</div><footer>All rights reserved by the owner of this page</footer></body></html>"""


def test_page_text_and_odd_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>Only a <b"), (1, PAGE)],
                                  "page_id long, html string")
    weights = fit_weights(pages)
    texts = [r[0] for r in pages.select(main_text("html", weights)).collect()]
    wanted = "A & B\n\nFirst bold text. Next line\n\nOne"
    assert texts[0] == texts[4] == wanted
    assert texts[1:3] == ["", ""]
    assert pages.limit(0).select(main_text("html", fit_weights(pages.limit(0)))).count() == 0


def test_advert_within_the_text_of_a_plain_page():
    begin, advert, end = ("begin " * 150).strip(), "buy " * 40, ("end " * 120).strip()
    page = (f"<body><div class='menu'>{'home ' * 30}</div><div><p>{begin}</p><div class='ad'><div>{advert}</div></div>"
            f"<p>{end}</p></div><div class='footer'>{advert}</div><div>{'stray ' * 20}</div></body>")
    assert extract(page, {"aside": -4.0}) == f"{begin}\n\n{end}"


# Made-up page parts.
STORY = "<h1>The title</h1><p>" + "The story goes on for long. " * 15 + "</p>"
STORY_TEXT = "The title\n\n" + ("The story goes on for long. " * 15).strip()
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/us'>About us</a></li></ul></nav>"
FOOTER = "<footer>Copyright by us</footer>"


@pytest.mark.parametrize("body, added", [
    (f"{MENU}<div class='has-sidebar'><div>{STORY}</div><div class='sidebar'>Buy this</div></div>{FOOTER}", ""),
    (f"<form id='page'>{MENU}<div>{STORY}</div><input type='text'>{FOOTER}</form>", ""),
    (f"{MENU.removesuffix('</nav>')}<div>{STORY}</div>{FOOTER}", ""),
    (f"{MENU}<article>{STORY}<section class='related-work'><p>Others did it first.</p></section></article>", "Others did it first."),
    (f"{MENU}<article>{STORY}</article><article class='comment'><p>{'I do not agree. ' * 30}</p></article>{FOOTER}", ""),
    (f"{MENU}<article>{STORY}<p class='advert'>Buy now</p><p>The end.</p></article>{FOOTER}", "The end."),
    (f"<div><a href='/'>Home</a> <a href='/us'>About us</a></div><div>{STORY}</div><div><a href='/more'>More of this</a></div>", ""),
], ids=["wrapper", "form", "open menu", "section", "comment", "advert", "links"])
def test_names_of_elements_only_hint_at_boilerplate(body, added):
    assert extract(f"<html><body>{body}</body></html>", {"aside": -4.0}) == "\n\n".join(filter(None, [STORY_TEXT, added]))


def test_page_without_a_named_main_part():
    page = "<body><div class='menu'><a>Home</a></div><div><p>The story goes on here.</p><p>And on.</p></div></body>"
    assert extract(page, {}) == "The story goes on here.\n\nAnd on."


def test_word_tags_do_not_depend_on_where_chains_are_cut():
    random = np.random.default_rng(9)
    texts = [" ".join(f"w{i}" for i in random.integers(0, 500, n)) for n in (300, 0, 64, 130)]
    tagger = SpanTagger(random.normal(size=1 << TABLE_BITS), 0.0, np.array([[1.0, -1.0], [-1.0, 1.0]]), np.zeros(3))
    block, = blocks(pa.array(texts))
    scores = tagger.weights[word_features(block)].sum(1)
    whole = [marginals(scores[None, a:b], np.array([b - a]), tagger.moves)[0][0]
             for a, b in zip(block.bounds[:-1], block.bounds[1:]) if a < b]
    assert np.allclose(tagger.tag(block), np.concatenate(whole), atol=1e-3)
