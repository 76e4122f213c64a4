"""Main text extraction: parsing, learning, held-out layouts."""

from __future__ import annotations

import random

import numpy as np

from jobtide.llm import main_text as mt


def test_blocks_of_broken_markup():
    page = ("<!DOCTYPE html><title>no</title><script>var a='</p><p>no';</script><body><nav><a href=x>Menu</a></nav>"
            "<p title='a>b'>One &amp;\n two<br>bo<b>ld</b><p>th&eacute; end<!-- <p>no</p> --><div>x</div> y < z")
    assert [b[0] for b in mt.blocks(page)] == ["Menu", "One & two", "bold", "thé end", "x", "y < z"]
    assert mt.blocks("") == [] and mt.blocks("<p> &nbsp; </p>") == []
    assert [b[0] for b in mt.blocks("<script>never closed <p>no")] == []


def test_formulas_stay_and_scripts_run_to_their_end_tag():
    page = ("<p>Let <math><mi>x</mi><annotation encoding=tex>\\x</annotation></math> be <svg/>odd.</p>"
            "<script src='x'/>var a = 1;</script><title-bar>Seen</title-bar>")
    assert [b[0] for b in mt.blocks(page)] == ["Let x be odd.", "Seen"]


def test_labelling_scores_equal_the_training_pass():
    rnd = np.random.default_rng(3)
    pages = [rnd.random((n, mt.INPUT)).astype(np.float32) for n in (1, 7, 4)]
    model = mt.BlockLabeller()
    want, _ = model.forward(*mt.padded(pages))
    for row, found, page in zip(want, model.scores([model.read(p) for p in pages]), pages):
        assert np.allclose(found, row[:len(page)], atol=1e-5)


def test_gradients_match_differences():
    rnd = np.random.default_rng(0)
    pages = rnd.random((3, 5, mt.INPUT)).astype(np.float32)
    sizes, want = np.array([5, 2, 4]), rnd.integers(0, 2, (3, 5))
    mask = np.arange(5) < sizes[:, None]
    model = mt.BlockLabeller()
    model.weights = [w.astype(np.float64) for w in model.weights]

    def loss():
        p, _ = model.forward(pages, sizes)
        return -(np.log(np.where(want, p, 1 - p)) * mask).sum()

    found, state = model.forward(pages, sizes)
    for weight, slope in zip(model.weights, model.gradients(state, (found - want) * mask)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        down = loss()
        weight[at] += 1e-3
        assert abs((up - down) / 2e-3 - slope[at]) < 0.02 * abs(slope[at]) + 1e-3


def test_held_out_layouts():
    rnd = random.Random(12345)
    made = [m for m in (mt.labelled_page(rnd) for _ in range(300)) if len(m[1])]
    model = mt.trained()
    found = model.label([model.read(m[0]) for m in made])
    assert np.concatenate([f == (m[1] > 0) for f, m in zip(found, made)]).mean() > 0.98


def test_pages_table(spark):
    # Invented page.
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A  quiet harbour</h1>"
            "<p>The boats came in late &amp; the market was closed.</p><p>Nobody minded.</p></article>"
            "<footer>© all rights reserved</footer></body></html>")
    want = "A quiet harbour The boats came in late & the market was closed. Nobody minded."
    long = page.replace("<p>Nobody", "<p>Boats again.</p>" * 5000 + "<p>Nobody")
    rows = [(1, page, "x"), (1, page, "x"), (2, None, None), (None, "", "x"), (3, long, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = mt.extract_main_text(pages)
    assert got.columns == ["text", "page_id"]
    texts = [r.text for r in got.collect()]
    assert texts[:4] == [want, want, "", ""] and texts[4].count("Boats again.") == 5000
    assert mt.extract_main_text(pages.limit(0)).collect() == []
