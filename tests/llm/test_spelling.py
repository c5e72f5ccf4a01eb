"""Spelling variants of small made-up vocabularies, against a comparison of all pairs."""

import random

import pytest

from roastery.llm import spelling
from roastery.llm.spelling import near_words, spelling_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[k + (len(a) == len(b)) :] == long[k + 1 :]


def plain_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: f for w, f in best.items() if counts[f] >= 2 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, forms.get(w), root, counts[w], len(near[w]), counts[forms[w]] if w in forms else None))
    return rows


@pytest.mark.parametrize("bucket_words", [7, 20_000])
def test_variants_equal_all_pairs(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    draw = random.Random(8)
    counts = {"".join(draw.choices("abé", k=draw.randint(5, 8))): int(3 * 1.6 ** draw.randint(0, 25)) for _ in range(500)}
    counts |= {"🙂🙂🙂🙂🙂": 7, "🙂🙂🙂🙂🙂🙂": 3, "lonesome": 3}
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, "x") for w in counts] + [(None, 9, "x"), ("abcdefg", None, "x"), ("tiny", 50, "x"), ("rarely", 2, "x")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, near string")).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == plain_variants(counts)


def test_pairs_come_once_and_short_words_too(spark):
    words = ["a", "b", "aa", "ab", "ba", "aab", "aaab", "abab", "bbbb"]
    pairs = [(r.word, r.near) for r in near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if one_apart(a, b))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
