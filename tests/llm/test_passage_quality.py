"""Passage quality on made-up texts: held-out accuracy, gradients and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from roastery.llm import passage_quality
from roastery.llm.passage_quality import FEATURES, describe_passages, fit_passages, learn_quality, score_quality

WORDS = "the people of this house were walking through their garden with another friend before dinner".split()


def made_up_text(draw, good, passages):
    parts = [" ".join(draw.choices(WORDS, k=50)) for _ in range(passages)]
    if not good:  # one passage among all
        parts[draw.randrange(passages)] = " ".join(f"{w}$$$" for w in draw.choices(WORDS, k=50))
    return " ".join(parts)


def test_one_bad_passage_is_found_in_held_out_texts(spark):
    draw = random.Random(2)
    rows = [(k, made_up_text(draw, k % 2, draw.randint(1, 12)), k % 2, "x") for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, quality string")
    found = score_quality(docs.where("doc_id >= 300"), learn_quality(docs.where("doc_id < 300")), "doc_id").collect()
    assert np.mean([(r.quality > 0.5) == r.doc_id % 2 for r in found]) > 0.98
    texts = {k: text.split() for k, text, _, _ in rows}
    bad = [r for r in found if not r.doc_id % 2]
    assert np.mean(["$" in texts[r.doc_id][50 * r.decisive_passage] for r in bad]) > 0.95


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    x, first, label = draw.normal(size=(9, FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    w = fit_passages(x, first, label).weights
    w = {k: draw.normal(size=v.shape) / 3 for k, v in w.items()}

    def loss():
        odds, _ = passage_quality._forward(w, x, first)
        return np.mean(np.logaddexp(0, odds) - label * odds)

    slopes = passage_quality._gradients(w, x, first, label)
    for name, values in w.items():
        at = tuple(draw.integers(0, n) for n in values.shape)
        before, values[at] = values[at], values[at] + 1e-5
        above, values[at] = loss(), before - 1e-5
        below, values[at] = loss(), before
        assert slopes[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_passages_of_slices_and_their_shares():
    texts = pa.array(["skipped", None, "", "aB é " * 30, "x!"])
    features, first = describe_passages(texts.slice(1))
    assert first.tolist() == [0, 1, 2, 4, 5] and not features[:2].any()
    assert features[2, :3].tolist() == pytest.approx([1 / 4, 1 / 4, 0]) and features[2, 10] == pytest.approx(1 / 2)
    assert features[4, 5] == pytest.approx(1 / 2)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", None), (3, " \n", 0), (4, "word " * 100_000, 1), (4, "word", 1)], "doc_id long, text string, label int")
    model = learn_quality(docs)
    rows = sorted((r.doc_id, r.n_passages, r.quality) for r in score_quality(docs, model, "doc_id").collect())
    assert [r[:2] for r in rows] == [(1, 1), (2, 1), (3, 1), (4, 1), (4, 2000)] and all(0 <= r[2] <= 1 for r in rows)
    assert rows[0][2] == rows[1][2] == rows[2][2]
    none = learn_quality(docs.limit(0))
    assert [r.quality for r in score_quality(docs.limit(1), none, "doc_id").collect()] == pytest.approx([0.5], abs=0.05)
    assert score_quality(docs.limit(0), none, "doc_id").count() == 0
