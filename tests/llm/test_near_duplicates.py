import random
import re

import pyarrow as pa
import pytest

from roastery.llm import near_duplicates as module
from roastery.llm.near_duplicates import near_duplicates, shingle_sets

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    of = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = {i: low if c == high else c for i, c in of.items()}
    return {i: (len(sets[i]), of[i], of[i] == i) for i in ids}


def made_up_texts():
    """Invented texts: groups of edited copies, short texts, blanks, odd white space and one long text."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    rows = []
    for group in range(25):
        base = draw.choices(words, k=draw.choice([3, 8, 40, 200, 400]))
        for _ in range(draw.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "One", "one", "ONE two", "É é", "é É", "a b c", "a b  C\n", "x " * 30000]
    order = list(range(len(rows)))
    draw.shuffle(order)
    return [(i * 3 + 1, rows[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("width", [4, 5])
def test_components_equal_brute_force(spark, width):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width=width).collect()}
    assert got == brute_force(rows, width, 80)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", 6)
    draw = random.Random(8)
    rows = []
    for group in range(3):  # made-up texts: chains of edits, so that the ends of a chain are less alike than neighbours
        words = [f"g{group}w{k}" for k in range(120)]
        for _ in range(50):
            rows.append((len(rows) * 7 % 150, " ".join(words)))
            words[draw.randrange(120)] = f"new{draw.random()}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows, 5, 80)


def test_empty_table_null_ids_and_repeated_rows(spark):
    kind = "doc_id long, text string, component_id string, node int"
    assert near_duplicates(spark.createDataFrame([], kind)).collect() == []
    rows = [(None, "a b c d e f", "x", 1), (4, "a b c d e f", None, 1), (4, "a b c d e f", "x", None), (2, "A b c d e f", "", 0)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, kind)).collect()), key=str)
    assert got == [(2, 2, 2, True), (4, 2, 2, False), (4, 2, 2, False), (None, 2, None, True)]


def test_shingles_of_a_sliced_column():
    texts = pa.array(["skip me", "a b c", None, "A  b\tc"])[1:]
    sets = shingle_sets(texts, 4)
    assert [len(s) for s in sets] == [1, 0, 1]
    assert sets[0][0] == sets[2][0]
