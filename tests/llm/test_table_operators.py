"""Shards, quality rules, mixing and neighbours on small made-up tables, odd rows included."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roastery.llm.mixing import describe_documents, mix_documents
from roastery.llm.neighbours import nearest_neighbours
from roastery.llm.quality import boilerplate_lines, clean_documents, rate_documents, with_text_statistics
from roastery.llm.sharding import assign_shards, even_tree, tree_shard

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_added_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(40_000).withColumn("at", tree_shard(F.col("id"), even_tree(2, 4, 5)))
    grown = ids.withColumn("one", tree_shard(F.col("id"), even_tree(2, 4, 5), (1.0,))).withColumn("two", tree_shard(F.col("id"), even_tree(2, 4, 5), (1.0, 2.0)))
    assert grown.where("one != at and one != 40 or two != one and two != 41").count() == 0
    sizes = Counter(r["at"] for r in ids.collect())
    assert sorted(sizes) == list(range(40)) and min(sizes.values()) > 800 and max(sizes.values()) < 1200
    heavy = Counter(r[0] for r in spark.range(20_000).select(tree_shard(F.col("id"), (((3.0, 1.0),), ((0.0, 4.0),)))).collect())
    assert 2 not in heavy and heavy[0] == pytest.approx(7500, rel=0.1) and heavy[3] == pytest.approx(10_000, rel=0.1)


def test_slots_are_gapless_and_odd_rows_have_a_shard(spark):
    rows = [(k % 300, "é" if k % 3 else None, None, "s", 1) for k in range(500)] + [(None, "", None, None, None)]
    placed = assign_shards(spark.createDataFrame(rows, DOCS), even_tree(1, 2, 2)).collect()
    assert len(placed) == 501
    for shard in {r.shard for r in placed}:
        own = sorted((r for r in placed if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert [r.text_crc32 for r in own] == sorted(r.text_crc32 for r in own)
    assert {r["size"] for r in placed} == {16, 18}
    assert assign_shards(spark.createDataFrame([], DOCS), even_tree(1, 2, 2)).count() == 0


def statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often, lines = Counter(windows), [x for x in (text or "").split("\n") if WORD.search(x)]
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    texts = [None, "", "\n \n", "a b", "a a a a", "a b c x a b c a b c", "é # |\né # |\n\né # | \n", "a b c d e " * 3000, "one\ntwo\none\none"]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], DOCS)
    for row in with_text_statistics(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == statistics(row.text), row.doc_id


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(60)).translate(letters)
    line = " ".join(f"common{i}" for i in range(70)).translate(letters)
    rows = [(k, f"{own(k)}\nShare this page!\n{own(k + 1000)}", "en", "a", 1) for k in range(30)]
    rows += [(100 + k, f"{line}\nfew own words {'abcdefghijkl'[k]}", "en", "b", 1) for k in range(12)]
    rows += [(200 + k, own(5000), "en", "c", 1) for k in range(40)]  # copies of one text are no boilerplate
    rows += [(300, None, None, None, None), (301, "short", "en", None, 5)]
    docs = spark.createDataFrame(rows, DOCS)
    verdicts = {r.doc_id: r.kept for r in rate_documents(docs).collect()}
    assert {k for k, kept in verdicts.items() if kept} == {*range(30), *range(200, 240)} and len(verdicts) == len(rows)
    cleaned = {r.doc_id: r for r in clean_documents(docs).where("n_chars > 0").collect()}
    assert set(cleaned) == {*range(30), *range(200, 240)}
    assert cleaned[3].text == f"{own(3)}\n{own(1003)}" and cleaned[3].n_chars == len(cleaned[3].text)
    assert clean_documents(docs.limit(0)).columns == docs.columns and rate_documents(docs.limit(0)).count() == 0


def test_repeated_lines_count_alike_in_hosts_of_any_size(spark):
    rows = [(k, f"own words {k:b}".replace("0", "a").replace("1", "b") + "\nShare this page!" * (k < 12), "en", "big", 1) for k in range(7000)]
    found = boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == 12 and {r.boilerplate_words for r in found} == {3}


def test_lines_of_numbers_are_compared_by_their_numbers(spark):
    table = lambda k: "\n".join(f"{k}{i}, {i * k}.5 | 2020-01-{i}" for i in range(10, 40))
    docs = spark.createDataFrame([(k, f"{table(k)}\n1  2 3" if k % 2 else f"{table(k)}\n1 2 3", "en", "a", 1) for k in range(100, 130)], DOCS)
    assert {r.boilerplate_words for r in boilerplate_lines(docs).collect()} == {3}
    assert {r.doc_id: r.text for r in clean_documents(docs).collect()} == {k: table(k) for k in range(100, 130)}


def test_mix_meets_its_targets(spark):
    rows = [(k, "a b c d e f g h i j" + " @" * (k % 4 == 0), ["en", "de", None][k % 3], "big" if k % 5 else f"s{k % 4}", 1) for k in range(12_000)]
    docs = spark.createDataFrame(rows + [(-1, None, "en", "big", 0), (-2, " ", "en", "big", 0)], DOCS)
    drawn = mix_documents(docs, {"source": 0.0, "lang": 1.0, "topic": 1.0}, keep=0.2)
    shares = {r.source: r.words for r in drawn.groupBy("source").agg(F.sum("n_words").alias("words")).collect()}
    total = sum(shares.values())
    assert total == pytest.approx(0.2 * 12_000 * 10.25, rel=0.06)
    assert all(w / total == pytest.approx(0.2, abs=0.03) for w in shares.values()) and len(shares) == 5
    assert drawn.agg(F.sum(F.col("n_words") / F.col("share_drawn"))).first()[0] == pytest.approx(12_000 * 10.25, rel=0.1)
    assert mix_documents(docs.limit(0), {"source": 0.5}).count() == 0


def test_small_sources_keep_their_own_targets(spark):
    rows = [(k, "a b c d e", "en", "big" if k < 2000 else f"s{k // 2}", 1) for k in range(6000)]  # a third in one source, the rest in 2,000
    drawn = mix_documents(spark.createDataFrame(rows, DOCS), {"source": 0.5}).select("source", "share_drawn").distinct().collect()
    shares = {r.source: r.share_drawn for r in drawn}
    size = 2000 ** 0.5 + 2000 * 2 ** 0.5
    assert shares["big"] == pytest.approx(3000 * 2000 ** 0.5 / size / 2000)
    assert len(shares) > 1000 and all(v == pytest.approx(3000 * 2 ** 0.5 / size / 2) for k, v in shares.items() if k != "big")


def test_words_are_counted_in_every_script(spark):
    counts = {None: 0, "": 0, " \n": 0, "one": 1, "one\ntwo\tthree": 3, "  a  b\r\n": 2, "é\u00a0è\u2003ê": 3, "漢字と仮名。": 5, "これ is 漢字": 5, "ภาษาไทย": 7, "한국어 텍스트": 2}
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(counts)], DOCS)
    assert {r.text: r.n_words for r in describe_documents(docs).collect()} == counts


def test_topics_follow_subject_and_kind(spark):
    topics = {"Released under the MIT License.": "licensing", "LICENCED to all": "licensing", "Call +49 (30) 1234567 now": "contact", "to a.b@example.com": "contact",
              "a |b| c": "tabular", "at 5 @ noon": "prose", None: "prose", "": "prose",
              "The patient left the hospital, and the doctor wrote to a.b@example.com.": "health", "L'économie souffre de l’inflation.": "economy",
              "Das Gericht hörte den Kläger.": "law", "one court and one patient": "prose", "A court and a judge " + "said other things " * 200: "prose",
              "words of no subject " * 20 + "the striker and the goalkeeper won the championship, the tournament": "sport"}
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(topics)], DOCS)
    assert {r.text: r.topic for r in describe_documents(docs).collect()} == topics


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32).astype(float)
    vectors[500:560] = vectors[500]  # ties go to the smaller id
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(9000, None, ""), (9020, [0.0] * 24, ""), (9040, [float("nan")] * 24, ""), (9060, [None] * 24, ""), (9080, [1.0, 2.0], ""), (9100, [], "")]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string"), F.col("vec_id") % 20 == 0, k=20)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, near in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [int(k) for k in np.lexsort((np.arange(3000), -scores)) if k != query][:20]
        hits += len({k for k, _ in near} & set(best))
        assert near == [(k, pytest.approx(scores[k], rel=1e-12)) for k, _ in near] and near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert hits >= 0.95 * 20 * len(got)
    assert [k for k, _ in got[500]] == list(range(501, 521))
    assert nearest_neighbours(found.selectExpr("vec_id", "array(score) embedding").limit(0), F.lit(True)).count() == 0
