"""Quality rules on text statistics and on lines that repeat across a host's documents.

Everything is a DataFrame expression. Lines travel as hashes, taken once and
stored; counts per host and line are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastery.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A line is boilerplate above this many different texts of its host, however many the host has.
LINE_TEXTS = 10
#: A document is depleted if boilerplate lines hold more than this share of its words.
DEPLETED_SHARE = 0.5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    A null text counts as empty. Repeated words are those in windows of three
    words that occur at least twice in the text, first occurrences included:
    hashed windows are sorted with their position in the low bits, equal
    neighbours are repeats, and the words under their positions are counted.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    step = docs.withColumns({"_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "_lines": lines})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    step = step.withColumn("_bits", F.length(F.bin("n_words")))
    low = F.expr("shiftleft(1L, _bits) - 1L")
    step = step.withColumn("_windows", F.expr("""sort_array(transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)),
        (h, i) -> shiftleft(xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)), _bits) + i))""")).drop("_hashes")
    step = step.withColumn("_low", low).withColumn("_repeats", F.expr("""sort_array(filter(transform(_windows, (w, i) ->
        if(shiftright(w, _bits) <=> shiftright(get(_windows, i - 1), _bits) or shiftright(w, _bits) <=> shiftright(get(_windows, i + 1), _bits),
           w & _low, -1L)), p -> p >= 0))""")).drop("_windows")
    step = step.withColumn("n_repeat_words", F.expr("""aggregate(transform(_repeats,
        (p, i) -> least(3L, coalesce(get(_repeats, i + 1) - p, 3L))), 0L, (a, n) -> a + n)""")).drop("_repeats", "_bits", "_low")
    # A filter on a statistic would otherwise be planned below these steps, with each step repeated inside the next.
    step = step.withColumn("_all", F.explode(F.array(F.struct(*STATISTICS)))).drop(*STATISTICS)
    return step.select("*", "_all.*").drop("_all")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _line_hash(line: Column) -> Column:
    """Hash of a line in lower case with digits, punctuation and white space folded; without letters, only white space is."""
    folded = F.regexp_replace(F.lower(line), r"[\s\p{Punct}\d]+", " ")
    return F.xxhash64(F.trim(F.when(line.rlike(r"\p{L}"), folded).otherwise(F.regexp_replace(line, r"\s+", " "))))


def _text_keys(host: str) -> dict[str, Column]:
    """Keys of a document's host (null is one of its own) and text."""
    return {"_host": F.xxhash64(F.col(host).isNull(), F.col(host)), "_text": F.xxhash64("text")}


def boilerplate_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """The boilerplate lines of each different text: _host, _text, hashes of the lines and the words they hold.

    A line counts once per different text of its host, so copies of one text
    don't make its lines boilerplate. Texts without such lines have no row.
    """
    texts = docs.where("text is not null").withColumns(_text_keys(host))
    lines = (texts.select("_host", "_text", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(WORD))
             .select("_host", "_text", "at", _line_hash(F.col("line")).alias("line"), F.regexp_count("line", F.lit(WORD)).alias("words"))
             .distinct())
    lines = cut_lineage(lines)  # counted per host and joined with the counts, from one pass over the texts
    often = (lines.select("_host", "line", "_text").distinct().groupBy("_host", "line").agg(F.count("*").alias("n"))
             .where(F.col("n") > LINE_TEXTS).select("_host", "line"))
    return (lines.join(often, ["_host", "line"]).groupBy("_host", "_text")
            .agg(F.collect_set("line").alias("boilerplate"), F.sum("words").alias("boilerplate_words")))


def rate_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Statistics and verdict of every document, without its text.

    Columns: doc_id, n_words and the other statistics, base_failed,
    boilerplate_words, and kept: false if the base rules fail or boilerplate
    lines hold over half of the words. Null and empty texts fail.
    """
    rated = with_text_statistics(docs.select("doc_id", "text", *_named(_text_keys(host)))).drop("text")
    rated = rated.join(boilerplate_lines(docs, host).drop("boilerplate"), ["_host", "_text"], "left").drop("_host", "_text")
    held = F.coalesce("boilerplate_words", F.lit(0))
    return rated.withColumns({"base_failed": base_failed(), "boilerplate_words": held,
                              "kept": ~base_failed() & (held <= DEPLETED_SHARE * F.col("n_words"))})


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their columns, without their boilerplate lines; n_chars follows the text."""
    own = docs.select(F.struct("*").alias("_row"), "text", *_named(_text_keys(host)))
    passed = with_text_statistics(own).where(~base_failed()).drop(*STATISTICS[1:])
    passed = (passed.join(boilerplate_lines(docs, host), ["_host", "_text"], "left")
              .where(F.coalesce("boilerplate_words", F.lit(0)) <= DEPLETED_SHARE * F.col("n_words")))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", _line_hash(line))), "\n")
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(rest)
    cleaned = passed.select("_row", text.alias("_clean"))
    new = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return cleaned.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
