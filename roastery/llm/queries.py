"""The operators of this package applied to the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.folds import held_out
from roastery.llm.html_text import extract_text
from roastery.llm.language import identify_languages, learn_languages
from roastery.llm.mixing import describe_documents, mix_documents
from roastery.llm.near_duplicates import near_duplicates
from roastery.llm.neighbours import nearest_neighbours
from roastery.llm.passage_quality import learn_quality, score_quality
from roastery.llm.pieces import decode_pieces, encode_pieces
from roastery.llm.quality import rate_documents
from roastery.llm.sharding import assign_shards, even_tree
from roastery.llm.toxicity import learn_toxic_words, score_toxicity
from roastery.llm.warc import base32_sha1, read_warc, write_warc
from roastery.session import cut_lineage, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component and keep flag of every document, linked from four-word shingles at 80 % similarity."""
    return near_duplicates(table(spark, folder, "documents"), width=4, percent=80)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; words are learned from labelled documents outside the held-out third."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out())
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = learn_toxic_words(docs.where("not held_out").select("doc_id", "text").join(labels, "doc_id"))
    scored = score_toxicity(docs, model, "doc_id", "held_out")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "passages")


def document_passage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its passages, learned from labelled documents outside the held-out fifth."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(parts=5, part=0))
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs.where("not held_out").select("doc_id", "text").join(labels, "doc_id"))
    scored = score_quality(docs, model, "doc_id", "held_out")
    return scored.select("doc_id", "held_out", F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"), "n_passages", "decisive_passage")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; languages are learned from documents outside the held-out third."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out())
    found = identify_languages(docs, learn_languages(docs.where("not held_out")), "doc_id", "held_out")
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_share").alias("score"), "spans")


def document_tokens(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them; the model defaults to one in TOKENIZER_DIR."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), path)
    return decode_pieces(tokens.drop("text"), path, to="decoded")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard, slot and size of every document among 40 shards, and its shard once one more has joined."""
    placed = assign_shards(table(spark, folder, "documents"), even_tree(regions=2, racks=4, shards=5))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of every document, with lines compared within its source."""
    return rate_documents(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words")


#: Smoothing of each axis: sources and topics are evened out more than languages.
MIX_AXES = {"source": 0.5, "lang": 0.7, "topic": 0.5}


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the corpus' words, drawn so that sources, languages and topics meet smoothed shares."""
    described = describe_documents(table(spark, folder, "documents")).select("doc_id", "source", "lang", "topic", "n_words")
    mixed = mix_documents(cut_lineage(described), MIX_AXES)
    return mixed.select("doc_id", "source", "lang", "topic", "n_words", "share_drawn")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages as archives, read them back and list their records, with digests taken from the payloads read."""
    path = run_folder(spark, "warc")
    write_warc(table(spark, folder, "pages"), path)
    records = read_warc(spark, path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"), F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
