import random

import numpy as np
import pytest

from pubsentry.llm import main_text
from pubsentry.llm.html_blocks import page_blocks

SCHEMA = "page_id long, url string, html string"


def sentences(seed, n=80):
    """Word lists that the practice pages are made of, invented."""
    rng = random.Random(seed)
    return [["".join(rng.choice("aeilnorst") for _ in range(rng.randrange(2, 9))) for _ in range(25)] for _ in range(n)]


@pytest.fixture(scope="module")
def labeller():
    return main_text.practised(sentences(1))


def test_blocks_of_broken_and_odd_markup():
    source = """<!-- a <p>no</p> --><style>p{}</style><script>var t="</p>";</script>
    <p>one &amp; <b>t</b>wo<br>three&nbsp;  four &#233;<p>five</p></div> < 6 <a href='>'>link</a>
    <ul><li>x<li class="Side-Bar">y</ul><td title="a>b">cell<script>unclosed"""
    blocks = page_blocks(source)
    assert [b.text for b in blocks] == ["one & two three four é", "five", "< 6 link", "x", "y", "cell"]
    assert [b.path for b in blocks] == [("p",), ("p",), (), ("ul", "li"), ("ul", "li bar side"), ("td",)]
    assert blocks[2].linked == 4


def test_text_after_a_self_closing_icon():
    source = """<p>one <svg class="a>b" href='#i'/>two</p><svg/><p>three<svg><path d="m"/><text>no</text></svg> four</p>"""
    assert [b.text for b in page_blocks(source)] == ["one two", "three four"]


def test_slopes_match_finite_differences():
    rng = np.random.default_rng(2)
    model = main_text.Labeller(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x = rng.normal(size=(3, 5, main_text.INPUTS))
    there = np.arange(5) < np.array([[5], [3], [1]])
    y = rng.integers(0, 2, (3, 5)).astype(float)

    def loss():
        odds = model.log_odds(x, there)
        return (np.logaddexp(0, odds) - y * odds)[there].mean()

    for name, slope in model.slopes(x, there, y).items():
        weights = model.weights[name]
        for _ in range(4):
            at = tuple(rng.integers(0, s) for s in weights.shape)
            old, values = weights[at], []
            for shift in (1e-4, -1e-4):
                weights[at] = old + shift
                values.append(loss())
            weights[at] = old
            assert abs((values[0] - values[1]) / 2e-4 - slope[at]) < 1e-3 * max(0.01, abs(slope[at])) + 1e-5


def test_accuracy_on_layouts_it_has_not_seen(labeller):
    rng, right, total = random.Random(77), 0, 0
    for _ in range(200):
        source, labels = main_text.practice_page(rng, sentences(5))
        blocks = page_blocks(source)
        assert len(blocks) == len(labels)
        if blocks:
            x, there = main_text.padded([np.stack([main_text.block_vector(b) for b in blocks])])
            right += int(((labeller.log_odds(x, there)[0] > 0) == np.array(labels)).sum())
            total += len(labels)
    assert right / total > 0.97


def test_article_of_a_page(labeller):
    """A made-up page with every kind of part that is not the article."""
    body = [" ".join(s) + "." for s in sentences(9, 4)]
    page = f"""<html><head><title>T</title></head><body><header class="site-header"><p>Site name</p></header>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies</p></div>
    <article><h1>The heading</h1><p>{body[0]}</p><p>{body[1]}</p><p>{body[2]}</p></article>
    <aside class="sidebar"><p>Most read</p></aside><form class="newsletter"><label>Your mail</label></form>
    <section class="comments"><div class="comment"><p>{body[3]}</p></div></section>
    <footer>&copy; 2024 Site</footer></body></html>"""
    assert main_text.main_texts(labeller, [page, ""]) == ["\n\n".join(["The heading", *body[:3]]), ""]


def test_practice_pages_borrow_words_of_whole_pages(spark, labeller, monkeypatch):
    borrowed = []
    monkeypatch.setattr(main_text, "practised", lambda texts: borrowed.extend(texts) or labeller)
    source = "<p>start</p>" + "<p>more words</p>" * 3000 + "<p>end</p>"
    main_text.extract_main_text(spark.createDataFrame([(1, "u", source)], SCHEMA))
    assert (borrowed[0], borrowed[-1], len(borrowed)) == (["start"], ["end"], 3002)


def test_odd_rows(spark):
    pages = [(1, "u", None), (2, None, ""), (None, "u", "<article><h1>a b</h1><p>" + "long " * 40_000 + "</p></article>"), (3, "u", "<<p"), (3, "u", "<<p")]
    df = spark.createDataFrame(pages, SCHEMA).withColumnRenamed("url", "text")
    rows = main_text.extract_main_text(df).collect()
    assert len(rows) == 5
    by_id = {r.page_id: r for r in rows}
    assert by_id[1].text == "" and by_id[2].n_chars == 0
    assert by_id[None].n_chars == len(by_id[None].text) >= 199_999
    assert main_text.extract_main_text(df.limit(0)).count() == 0
