"""From raw documents to a token table: quality rules, language, near duplicates, source mix, tokens.

Each stage is a function of (spark, documents, data folder). ``run`` writes
every stage's result to the shared folder and reads it back for the next one,
so a stopped run loses one stage at most and no plan spans two stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastery.llm.language import identify_languages, learn_languages
from roastery.llm.mixing import mix_documents
from roastery.llm.near_duplicates import near_duplicates
from roastery.llm.pieces import encode_pieces
from roastery.llm.quality import clean_documents
from roastery.llm.queries import MIX_AXES
from roastery.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return clean_documents(docs)


#: A text's own language replaces its lang if it holds at least this share of the letters.
SURE_SHARE = 0.8
#: Texts that fit the learned languages less than this are in none of them; clean texts stay above -1.3, other languages below -5.
LEAST_FIT = -2.0


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a learned language; a lang that is missing or clearly contradicts the text is replaced."""
    found = identify_languages(docs, learn_languages(docs), *docs.columns).where((F.col("language") != "und") & (F.col("language_fit") >= LEAST_FIT))
    own = F.when(F.col("language_share") >= SURE_SHARE, F.col("language")).otherwise(F.coalesce("lang", "language"))
    return found.withColumn("lang", own).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id belong to no group and stay."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics."""
    return mix_documents(docs, MIX_AXES).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", near_duplicate_groups),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
