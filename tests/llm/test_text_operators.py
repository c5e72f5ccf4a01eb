"""Text operators on small made-up texts, odd rows included."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece

from corpus_pipeline import language
from roastery.llm.html_text import extract_text, main_text
from roastery.llm.language import best_labels, identify_languages, learn_languages
from roastery.llm.pieces import PieceTransducer, decode_pieces, encode_pieces
from roastery.llm.toxicity import learn_toxic_words, maximal_segments, score_toxicity
from roastery.llm.warc import read_warc, write_warc
from roastery.session import run_folder

ODD_TEXTS = [None, "", " ", "  a  b ", "▁x", "tab\tline\n\nend ", "Grüße 漢字 🙂 \x00", "word " * 20000, "x" * 5000, "same", "same"]
DOCS = "doc_id long, text string, language int, n_tokens string"


def odd_docs(spark, rows=None):
    return spark.createDataFrame([(k, t, k, "x") for k, t in enumerate(ODD_TEXTS)] if rows is None else rows, DOCS)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    tokens = encode_pieces(odd_docs(spark), model_path)
    rows = decode_pieces(tokens.withColumnRenamed("text", "before"), model_path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.token_ids == library.encode(row.before or "") and row.n_tokens == len(row.token_ids)
        assert row.text == (row.before or "").replace("▁", " ")
    assert encode_pieces(odd_docs(spark, []), model_path).count() == 0


def test_merge_paths_on_random_characters(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces, draw = PieceTransducer.from_model(open(model_path, "rb").read()), random.Random(3)
    texts = ["".join(draw.choices("abcdeth rro  ▁.\né漢", k=draw.randint(0, 25))) for _ in range(2000)]
    assert [x.tolist() for x in pieces.encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map_and_whole_pieces_equal_the_library(model_path, squeeze):
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto.FromString(open(model_path, "rb").read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model.normalizer_spec.precompiled_charsmap = proto.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    for text in ("<turn>", "<turn>x"):
        model.pieces.add(piece=text, score=0.0, type=proto.ModelProto.SentencePiece.USER_DEFINED)
    data = model.SerializeToString()
    library, pieces, draw = sentencepiece.SentencePieceProcessor(model_proto=data), PieceTransducer.from_model(data), random.Random(6)
    marks = ["ﬁ", "e\u0301", "Å", "①", "\t", "\u200b", "ｶﾞ", "한", "<turn>", "<turn>x", "the", " ", " ", "a", "▁", "🙂", "e", "\u0301", "½"]
    texts = ["".join(draw.choices(marks, k=draw.randint(0, 12))) for _ in range(2000)]
    assert [x.tolist() for x in pieces.encode(texts)] == library.encode(texts)


def test_unigram_path_has_the_best_score():
    vocabulary = [("<unk>", None), ("▁", -3.0), ("a", -2.0), ("b", -2.5), ("ab", -3.0), ("ba", -2.2), ("aba", -5.5), ("▁a", -3.1)]
    pieces = PieceTransducer(vocabulary, merges=False, byte_ids=[], unknown=0)
    score = dict(vocabulary[1:])
    for text in map("".join, itertools.product("ab", repeat=6)):
        whole = "▁" + text
        cuts = ([whole[i:j] for i, j in zip((0, *c), (*c, len(whole)))] for n in range(7) for c in itertools.combinations(range(1, 7), n))
        best = max(sum(score[p] for p in c) for c in cuts if all(p in score for p in c))
        assert sum(vocabulary[k][1] for k in pieces.encode([text])[0]) == pytest.approx(best)


def test_language_stage_mends_labels_and_rejects_unknown_languages(spark):
    draw = random.Random(5)
    words = {"en": "the people of this house were walking through their garden with another friend".split(),
             "de": "die leute aus diesem haus gingen durch ihren garten mit einem anderen freund".split()}
    text = lambda lang: " ".join(draw.choices(words[lang], k=80))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["en", "de"] * 50)]
    rows += [(200, text("de"), "en"), (201, text("en"), None), (202, "kaikki ihmiset syntyvät vapaina ja tasavertaisina " * 15, None),
             (203, " ".join(text(x) for x in ("en", "de")), "de"), (204, "12 34", "en")]
    found = {r.doc_id: r.lang for r in language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()}
    assert found == {k: lang for k, _, lang in rows[:100]} | {200: "de", 201: "en", 203: "de"}


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><nav><ul><li><a href="/">Home</a></li>
<li><a href="/b">News</a></li></ul></nav><div class="ad">Buy this now, today.</div><article><header><h1>Title &amp; more</h1></header>
<p><b>First  line<br>goes\non &eacute;<p>Yes.</p><script>var t="</p>";</script><aside>See also</aside><p title="a>b">Last <a href="x">link</a>.</p>
<div id="comments"><p>I disagree with every word of this.</p></div></article><footer>&copy; Someone</footer></body></html>"""


def test_pages_without_a_head_end_and_with_formulas():
    start, article = "<html><head><meta charset=utf-8><title>No</title><style>p{}</style><script>x</script>", "<article><p>The whole article stays.</p></article>"
    for page in (f"{start}<body>{article}", f"{start}{article}", f"{start}</head><body>{article}</body>", f"<title>No</title>{article}"):
        assert main_text(page) == "The whole article stays."
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding='tex'>E=m</annotation></semantics></math>"
    assert main_text(f"<article><p>Here {formula} holds.</p></article>") == "Here E=m holds."


LONG = "This paragraph of the article is long enough to be read as its text by anyone who looks."


@pytest.mark.parametrize("page, text", [
    (f'<article><h1>Title</h1><p>{LONG}</p></article><div id="comments"><article class="comment-body"><p>{LONG}</p></article></div>', f"Title\n{LONG}"),
    (f'<article><p>{LONG}</p></article><section class="related"><article><h3>Teaser</h3><p>{LONG}</p></article></section>', LONG),
    (f"<main><p>{LONG}</p><aside><article><p>{LONG}</p></article></aside></main>", LONG),
    (f'<body class="has-sidebar"><p>{LONG}</p><p>{LONG}</p></body>', f"{LONG}\n{LONG}"),
    (f'<article><div class="entry-header"><h1>Title</h1></div><p>{LONG}</p></article>', f"Title\n{LONG}"),
    (f'<header class="article-header"><h1>Title</h1></header><p>{LONG}</p>', f"Title\n{LONG}"),
    (f'<article><p class="notice">We use cookies.<p>{LONG}</article>', LONG),
    (f'<article><p>{LONG}</p><ul><li class="share">Share this<li>A point of the text</ul></article>', f"{LONG}\nA point of the text"),
])
def test_surrounding_elements_decide(page, text):
    assert main_text(page) == text


def test_main_text_of_pages(spark):
    assert main_text(PAGE) == "Title & more\nFirst line goes on é\nYes.\nLast link."
    assert main_text("<nav><a>Home</a></nav><p>A page without an article element still has its text found by density.</p>").startswith("A page")
    pages = spark.createDataFrame([(1, PAGE, 5), (2, None, 5), (3, "", 5), (4, "<div class='ad'>", 5), (5, "<p>" + "long words " * 50000, 5)], "page_id long, html string, n_chars int")
    rows = {r.page_id: r for r in extract_text(pages).collect()}
    assert [rows[k].text for k in (2, 3, 4)] == ["", "", ""] and rows[5].n_chars == 549_999
    assert rows[1].n_chars == len(rows[1].text)
    assert extract_text(pages.limit(0)).count() == 0


def test_malformed_pages_are_read_in_linear_time():
    assert main_text("<div>" * 100_000 + "deep") == "deep"
    assert main_text("<a " * 100_000).startswith("<a <a")
    assert main_text("<article><p>1 < 2 and <b>3 > 2</b></div></article>") == "1 < 2 and 3 > 2"


def test_archives_round_trip_and_skip_what_predicates_rule_out(spark):
    pages = [(1, "http://a/ b\r\n", "same é"), (7, None, "same é"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "WARC/1.1\r\n\r\nno record"), (6, "http://f", "z" * 300_000)]
    path = run_folder(spark, "archive-test")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    rows = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(rows) == len(pages)
    revisits = {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"}
    assert revisits == {"<urn:page:1>": "<urn:page:7>", "<urn:page:3>": "<urn:page:4>"}
    for page, _, html in pages:
        row, payload = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert int(row.payload_length) == len(payload)
        if row.record_type == "response":
            assert bytes(row.payload) == payload
        digest = __import__("base64").b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_digest == f"sha1:{digest}"
    some = read_warc(spark, path, payloads=False).where("record_type = 'revisit' and target_uri != ''")
    assert [(r.record_id, r.payload) for r in some.collect()] == [("<urn:page:1>", None), ("<urn:page:3>", None)] or some.count() == 2


def test_segments_take_linear_time():
    scores = np.full(400_001, -0.5)
    scores[::2], scores[0] = 0.4, 50.0
    assert len(maximal_segments(scores)) == 200_001


def test_segments_equal_brute_force():
    draw = np.random.default_rng(2)
    for _ in range(300):
        scores = draw.integers(-4, 5, draw.integers(1, 12)).astype(float)
        left, expected = [(0, len(scores))], []
        while left:  # the best segment first, then the best ones left and right of it
            low, high = left.pop()
            spans = [(scores[a:b].sum(), -(b - a), -a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if spans and (best := max(spans))[0] > 0:
                expected.append((-best[2], best[3] - 1, best[0]))
                left += [(low, -best[2]), (best[3], high)]
        found = maximal_segments(scores)
        assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in expected))
        assert max([s for *_, s in found], default=0) == max([s for *_, s in expected], default=0)


def labelled_texts(n=400):
    """Made-up training texts: neutral words, and insults of an invented language in the toxic ones."""
    draw = random.Random(1)
    neutral = [f"{a}{b}" for a in ("lor", "mip", "sel", "tan", "dov") for b in ("a", "en", "il", "om", "ur", "et")]
    rows = []
    for k in range(n):
        words = draw.choices(neutral, k=60)
        if k % 5 == 0:
            for _ in range(4):
                words[draw.randrange(60)] = "grobax" + draw.choice(["", "en", "il"])
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = labelled_texts()
    train = spark.createDataFrame(rows[:300] + [(None, None, 1), (9, "x", None)], "doc_id long, text string, toxic int")
    model = learn_toxic_words(train)
    scored = score_toxicity(spark.createDataFrame(rows[300:], "doc_id long, text string, toxic int"), model, "doc_id", "toxic").collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) and bool(r.passages) == bool(r.toxic) for r in scored)
    odd = score_toxicity(odd_docs(spark), model, "doc_id").collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.toxicity < 0.7 for r in odd)
    none = learn_toxic_words(train.limit(0))
    assert all(0 <= r.toxicity < 0.7 for r in score_toxicity(odd_docs(spark), none, "doc_id").collect())


def test_best_labels_equal_every_path():
    draw = np.random.default_rng(4)
    sizes = [3, 0, 5, 1]
    bounds, scores = np.concatenate([[0], np.cumsum(sizes)]), draw.normal(size=(9, 3))
    labels = best_labels(scores, bounds, 0.8)
    for low, high in zip(bounds[:-1], bounds[1:]):
        worth = lambda path: sum(scores[low + k, s] for k, s in enumerate(path)) - 0.8 * sum(a != b for a, b in zip(path, path[1:]))
        assert worth(labels[low:high]) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=high - low))))


def test_quotation_marks_change_no_language(spark):
    quoted = "“the” — ‘house’ «of» “the” … “king” " * 40
    model = learn_languages(spark.createDataFrame([(quoted, "en"), ("der könig und sein garten mit haus " * 40, "de")], "text string, lang string"))
    docs = spark.createDataFrame([(1, "“König” “Garten” “Haus”", True), (2, "König Garten Haus", True), (3, "“…” — 「」", True)], "doc_id long, text string, has_letter boolean")
    found = {r.doc_id: (r.language, r.language_share, len(r.spans)) for r in identify_languages(docs, model, "doc_id", "has_letter").collect()}
    assert found == {1: ("de", 1.0, 1), 2: ("de", 1.0, 1), 3: ("und", 0.0, 0)}


def test_language_spans(spark):
    one, two, greek = "the house of the king " * 30, "der könig und sein haus " * 30, "το σπίτι του βασιλιά " * 30
    train = spark.createDataFrame([(one, "en"), (two, "de"), (greek, "el"), (None, "fr"), ("x", None)], "text string, lang string")
    model = learn_languages(train)
    texts = [one, "haus und könig", "βασιλιά", one + two, None, "", "12 + 3", "—"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in identify_languages(docs, model, "doc_id").collect()}
    assert [rows[k].language for k in range(8)] == ["en", "de", "el", rows[3].language, "und", "und", "und", "und"]
    assert [s.lang for s in rows[3].spans] == ["en", "de"] and rows[3].spans[1].first_word == 150
    assert rows[0].language_share == 1 and rows[4].language_share == 0
    assert {r.language for r in identify_languages(odd_docs(spark), learn_languages(train.limit(0)), "doc_id").collect()} == {"und"}
