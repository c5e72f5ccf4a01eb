"""The text queries and the corpus pipeline over a small folder of tables; all texts, pages and labels are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from roastery.llm import queries
from roastery.llm.pieces import decode_pieces

WORDS = {
    "en": "the river and a house were near this old road where people would often walk with their friends after work because it was quiet there".split(),
    "de": "der fluss und ein haus lagen nahe bei dieser alten straße wo die leute nach der arbeit oft mit ihren freunden gingen weil es dort ruhig war".split(),
}
HARSH, CLUMSY = "blorkface snarfwit grumbleclot".split(), "clickbuy freewin megadeal".split()
MODEL = "piece_bpe_32k.model"


def part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def made_documents():
    """Documents and labels: two languages, near and exact copies, a line that all texts of a source share, odd rows."""
    draw = random.Random(7)
    docs, labels = [], []
    for k in range(600):
        lang = "de" if k % 3 == 0 else "en"
        words = draw.choices(WORDS[lang], k=90)
        toxic, good = k % 4 == 1, k % 2
        for at in range(0, 60, 6):
            if toxic:
                words[at] = draw.choice(HARSH)
            if not good:
                words[at + 3] = draw.choice(CLUMSY)
        text = " ".join(words[:45]) + ".\n" + ("Share this page now!\n" if k % 5 == 0 else "") + " ".join(words[45:]) + "."
        docs.append((k, text, lang, f"site{k % 5}"))
        labels.append((k, int(good), int(toxic)))
    docs += [(1000 + k, docs[k][1], docs[k][2], "copies") for k in range(6)]
    docs += [(1100 + k, docs[k][1] + " One more.", docs[k][2], "copies") for k in range(6)]
    docs += [(1200, None, None, None), (1201, "", "en", "site1"), (1202, "too short", "en", "site1"), (1203, "12 34 !", None, "site2")]
    return docs, labels


def write_documents(spark, folder, docs, labels):
    rows = [(*row, len(row[1] or "")) for row in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    write_documents(spark, path, *made_documents())
    return path


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] for row in made_documents()[0]}


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("query, parts, held, column, limit", [
    (queries.document_toxicity, 3, 1, 2, 0.7), (queries.document_passage_quality, 5, 0, 1, 0.3)])
def test_labels_are_learned_outside_the_held_out_documents(spark, folder, texts, tmp_path, query, parts, held, column, limit):
    docs, labels = made_documents()
    found = by_id(query(spark, folder))
    assert found.keys() == texts.keys()
    for k, row in found.items():
        assert row.held_out == (part(k, parts) == held) and 0 <= row.score <= 1 and row.predicted == (row.score >= limit)
    unseen = [row for row in labels if part(row[0], parts) == held]
    assert np.mean([found[row[0]].predicted == row[column] for row in unseen]) > 0.95
    # Labels, languages and sources of held-out documents must not matter.
    other = [(k, 1 - q, 1 - t) if part(k, parts) == held else (k, q, t) for k, q, t in labels]
    write_documents(spark, str(tmp_path), [(k, t, "xx", "elsewhere") if part(k, parts) == held else (k, t, *rest) for k, t, *rest in docs], other)
    again = by_id(query(spark, str(tmp_path)))
    assert {k: row.score for k, row in again.items()} == pytest.approx({k: row.score for k, row in found.items()}, abs=1e-6)


def test_languages_are_learned_outside_the_held_out_documents(spark, folder, tmp_path):
    docs, labels = made_documents()
    found = by_id(queries.document_languages(spark, folder))
    assert found.keys() == {row[0] for row in docs}
    for k, text, lang, _ in docs:
        assert found[k].held_out == (part(k, 3) == 1) and 0 <= found[k].score <= 1
        # Two words that no text taught may pass for either language.
        assert found[k].lang_pred in ({"en", "de"} if text == "too short" else {lang if len(text or "") > 20 else "und"}), text
    write_documents(spark, str(tmp_path), [(k, t, "de" if part(k, 3) == 1 else lang, s) for k, t, lang, s in docs], labels)
    again = by_id(queries.document_languages(spark, str(tmp_path)))
    assert {k: row.lang_pred for k, row in again.items()} == {k: row.lang_pred for k, row in found.items()}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_duplicates_equal_a_comparison_of_all_pairs(spark, folder, texts):
    sets = {k: shingles(text, 4) for k, text in texts.items()}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    found = by_id(queries.document_duplicates(spark, folder))
    assert {k: (row.n_shingles, row.component_id, row.kept) for k, row in found.items()} == {k: (len(s), root[k], root[k] == k) for k, s in sets.items()}
    assert sum(not row.kept for row in found.values()) == 12


def test_shards_hold_every_document_once(spark, folder, texts):
    found = by_id(queries.document_shards(spark, folder))
    slots = defaultdict(list)
    for k, text in texts.items():
        raw, row = (text or "").encode(), found[k]
        assert (row["size"], row.text_crc32, row.law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        slots[row.shard].append(row.slot)
    assert len(found) == len(texts) and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_quality_verdicts_follow_the_base_rules_and_shared_lines(spark, folder, texts):
    found = by_id(queries.document_quality(spark, folder))
    for k, text in texts.items():
        words, row = re.findall(r"[^\x20\x09-\x0D]+", text or ""), found[k]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert (row.n_words, row.n_repeat_words, row.base_failed, row.kept) == (len(words), repeated, failed, not failed)
        # All texts of site0 hold the shared line; those of other sources don't.
        assert row.boilerplate_words == (4 if k < 600 and k % 5 == 0 else 0)


def test_mix_draws_documents_with_their_shares(spark, folder, texts):
    found = by_id(queries.document_mix(spark, folder))
    assert found.keys() < texts.keys() and all(0 < row.share_drawn <= 1 and row.n_words == len(texts[k].split()) for k, row in found.items())
    assert sum(row.n_words for row in found.values()) == pytest.approx(0.5 * sum(len((t or "").split()) for t in texts.values()), rel=0.15)


def test_tokens_equal_the_library(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    found = by_id(queries.document_tokens(spark, folder))
    assert {k: (row.token_ids, row.decoded) for k, row in found.items()} == {k: (library.encode(t or ""), t or "") for k, t in texts.items()}


def test_pages_are_extracted_and_archived(spark, tmp_path):
    article = lambda k: f"<html><body><nav><a href='/'>Home</a></nav><article><p>Page {k} tells of a long walk &amp; a river.</p><p>It  ends\nhere.</p></article></body></html>"
    pages = [(k, f"http://example.org/{k}", article(k % 4)) for k in range(10)] + [(20, "http://example.org/none", None), (21, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    read = {row.page_id: row for row in queries.page_texts(spark, str(tmp_path)).collect()}
    for k, url, html in pages:
        text = f"Page {k % 4} tells of a long walk & a river.\nIt ends here." if html else ""
        assert (read[k].url, read[k].text, read[k].n_chars) == (url, text, len(text))
    payloads = {k: (html or "").encode() for k, _, html in pages}
    last = {payload: k for k, payload in sorted(payloads.items())}
    records = {row.page_id: row for row in queries.page_archive(spark, str(tmp_path)).collect()}
    assert len(records) == len(read) == len(pages)
    for k, payload in payloads.items():
        first = last[payload] == k
        assert tuple(records[k])[:5] == (k, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                         "response" if first else "revisit", None if first else last[payload])


def test_neighbours_of_every_twentieth_vector(spark, tmp_path):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 8)).astype(np.float32).astype(float)
    spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = defaultdict(list)
    for row in queries.embedding_neighbours(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id])
        found[row.query_id].append(row.vec_id)
    exact = {q: [k for k in np.argsort(-vectors @ vectors[q]).tolist() if k != q][:20] for q in range(0, 300, 20)}
    assert found.keys() == exact.keys() and all(len(own) == 20 for own in found.values())
    assert np.mean([len({*found[q]} & {*exact[q]}) / 20 for q in exact]) >= 0.9


def test_pipeline_stages_take_effect_on_what_is_left(spark, folder, texts):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        left[name] = by_id(docs)
        assert name == "tokens" or docs.columns == columns
    whole = lambda text: text.replace("Share this page now!\n", "")
    assert left["quality rules"].keys() == {k for k in texts if k < 1200}
    assert all(row.text == (whole(texts[k]) if k < 600 and k % 5 == 0 else texts[k]) and row.n_chars == len(row.text) for k, row in left["quality rules"].items())
    assert left["language"].keys() == left["quality rules"].keys()
    assert left["near duplicates"].keys() == {k for k in texts if k < 600}
    assert left["source mix"].keys() < left["near duplicates"].keys() and len(left["source mix"]) > 200
    assert left["tokens"].keys() == left["source mix"].keys()
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    assert decode_pieces(docs.drop("text"), model).join(docs.select("doc_id", F.col("text").alias("own")), "doc_id").where("text != own").count() == 0
    assert {k: row.token_ids for k, row in by_id(corpus_pipeline.run(spark, folder)).items()} == {k: row.token_ids for k, row in left["tokens"].items()}


def test_wrong_and_missing_languages_are_mended(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 600")
    wrong = docs.withColumn("lang", F.when(F.col("doc_id") % 50 == 0, F.lit(None)).when(F.col("doc_id") % 50 == 1, "de").otherwise(F.col("lang")))
    mended = {k: row.lang for k, row in by_id(corpus_pipeline.language(spark, wrong, folder)).items()}
    assert mended == {k: row.lang for k, row in by_id(docs).items()}
