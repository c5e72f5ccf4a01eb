"""Spelling variants of a vocabulary: words one letter apart, found by FM-index search schemes.

A word one edit away from another shares its first or its second half. So
words are dealt out by their halves, and every bucket indexes its words in
both reading directions. A search matches one half exactly, then goes on to
the word's other end and allows one error, narrowing an interval of suffix
ranks with every letter. Work grows with the vocabulary and with the variants
found, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.textscan import run_positions
from roastery.session import cut_lineage

#: Words indexed together, about; and searches that advance together.
BUCKET_WORDS = 20_000
SEARCHES = 4_096
_PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64()), ("backwards", pa.bool_())])


class SuffixRanks:
    """FM-index of distinct words, each followed by a delimiter; searches read them from their last letter back.

    ``letters`` has the words' letters one after the other, numbered from 1.
    An interval (low, high) holds the ranks of all suffixes that start with
    the letters read so far.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray, alphabet: int):
        self.alphabet, ends = alphabet, np.cumsum(lengths + 1)
        text = np.zeros(int(ends[-1]), dtype=np.int64)
        inside = np.ones(len(text), dtype=bool)
        inside[ends - 1] = False
        text[inside] = letters
        self.size = len(text)
        rank = text + len(ends)
        rank[ends - 1] = np.arange(len(ends))  # delimiters differ, so equal endings are ordered by word
        step = 1
        while True:
            follows = np.zeros(self.size, dtype=np.int64)
            follows[:-step] = rank[step:] + 1
            keys = rank * (int(rank.max()) + 2) + follows
            order = np.argsort(keys, kind="stable")
            fresh = np.ones(self.size, dtype=bool)
            fresh[1:] = keys[order[1:]] != keys[order[:-1]]
            rank[order] = np.cumsum(fresh) - 1
            if fresh.all():
                break
            step *= 2
        self.word = np.searchsorted(ends, order, "right")
        self.before = text[order - 1]  # the letter ahead of each suffix, by rank
        self.places = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after reading one more letter; those without a match are empty."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def branch(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that can be read next, as (interval, letter); wide intervals may name others too."""
        wide = high - low > self.alphabet
        narrow = np.flatnonzero(~wide)
        widths = (high - low)[narrow]
        some = np.unique(np.repeat(narrow, widths) * (self.alphabet + 1) + self.before[run_positions(low[narrow], widths)])
        some = some[some % (self.alphabet + 1) > 0]
        every = np.add.outer(np.flatnonzero(wide) * (self.alphabet + 1), np.arange(1, self.alphabet + 1)).ravel()
        both = np.concatenate([some, every])
        return both // (self.alphabet + 1), both % (self.alphabet + 1)

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals whose letters are a whole word, and that word."""
        first = np.searchsorted(self.places, low)
        found = np.flatnonzero(np.searchsorted(self.places, high) > first)
        return found, self.word[self.places[first[found]]]


def one_error(index: SuffixRanks, words: np.ndarray, lengths: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (row of ``words``, indexed word) that differ by one edit behind the row's exact half.

    ``words`` holds one word a row in reading order, filled up with zeros.
    Runs of equal letters change at their end only, so each pair comes once.
    """
    row = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.size)
    high[:] = np.searchsorted(index.places, index.size)  # suffixes that are a delimiter: nothing read yet
    for at in range(int(halves.max(initial=0))):
        on = np.flatnonzero(halves[row] > at)
        low[on], high[on] = index.extend(low[on], high[on], words[row[on], at])
        live = high > low
        row, low, high = row[live], low[live], high[live]
    place, changed = halves[row], []
    while len(row):
        due, after = words[row, place], words[row, np.minimum(place + 1, words.shape[1] - 1)]
        inner = place < lengths[row]
        gone = inner & ((place + 1 == lengths[row]) | (after != due))
        changed.append((row[gone], place[gone] + 1, low[gone], high[gone]))
        of, letter = index.branch(low, high)
        other = letter != np.where(inner, due, 0)[of]
        of, letter = of[other], letter[other]
        lows, highs = index.extend(low[of], high[of], letter)
        live = highs > lows
        of, lows, highs = of[live], lows[live], highs[live]
        changed.append((row[of], place[of], lows, highs))
        swapped = inner[of]
        changed.append((row[of][swapped], place[of][swapped] + 1, lows[swapped], highs[swapped]))
        row, place, low, high = row[inner], place[inner] + 1, low[inner], high[inner]
        low, high = index.extend(low, high, due[inner])
        live = high > low
        row, place, low, high = row[live], place[live], low[live], high[live]
    row, place, low, high = (np.concatenate([c[k] for c in changed]) if changed else row for k in range(4))
    rows, found = [], []
    while len(row):
        done = place == lengths[row]
        hits, word = index.whole_words(low[done], high[done])
        rows.append(row[done][hits])
        found.append(word)
        row, place, low, high = row[~done], place[~done], low[~done], high[~done]
        low, high = index.extend(low, high, words[row, place])
        live = high > low
        row, place, low, high = row[live], place[live], low[live], high[live]
        place = place + 1
    none = np.zeros(0, np.int64)
    return np.concatenate(rows or [none]), np.concatenate(found or [none])


def _search_bucket(table: pa.Table) -> pa.Table:
    """Near words of a bucket's words: ``half`` letters at the start, or at the end, must be equal."""
    parts = [_PAIRS.empty_table()]
    for backwards in (False, True):
        part = table.filter(pc.equal(table["backwards"], backwards))
        if not len(part):
            continue
        part = part.sort_by([("word", "ascending"), ("asks", "descending")])
        names, asks = part["word"].to_pylist(), part["asks"].to_numpy()
        own = [k for k, name in enumerate(names) if not k or names[k - 1] != name]
        halves, asks = part["half"].to_numpy()[own].astype(np.int64), asks[own]
        names, counts = [names[k] for k in own], part["n"].to_numpy()[own]
        lengths = np.array([len(w) for w in names])
        points = np.frombuffer("".join(names).encode("utf-32-le"), dtype=np.uint32)
        alphabet, letters = np.unique(points, return_inverse=True)
        starts = np.cumsum(lengths) - lengths
        reading = run_positions(starts, lengths)
        reverse = np.repeat(2 * starts + lengths - 1, lengths) - reading
        ahead, back = (reverse, reading) if backwards else (reading, reverse)
        letters = letters.astype(np.int64) + 1
        index = SuffixRanks(letters[back], lengths, len(alphabet))
        rows = np.zeros((len(names), int(lengths.max()) + 1), dtype=np.int64)
        rows[np.repeat(np.arange(len(names)), lengths), reading - np.repeat(starts, lengths)] = letters[ahead]
        asking = np.flatnonzero(asks)
        for at in range(0, len(asking), SEARCHES):
            some = asking[at : at + SEARCHES]
            row, found = one_error(index, rows[some], lengths[some], halves[some])
            words = pa.array(names)
            parts.append(pa.table({"word": words.take(pa.array(some[row])), "near": words.take(pa.array(found)),
                                   "near_n": pa.array(counts[found]), "backwards": pa.array(np.full(len(row), backwards))}))
    return pa.concat_tables(parts)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of distinct ``words`` (word, n) that differ by one inserted, deleted or replaced letter."""
    size = F.length("word")
    copies = [F.struct(F.lit(back).alias("backwards"), half.cast("int").alias("half"), (half.cast("int") == own.cast("int")).alias("asks"))
              for back, own, halves in ((False, F.floor(size / 2), (F.floor((size - 1) / 2), F.floor((size + 1) / 2))),
                                        (True, F.ceil(size / 2), (F.ceil((size - 1) / 2), F.ceil((size + 1) / 2)))) for half in halves]
    dealt = words.select("word", "n", F.explode(F.array(*copies)).alias("copy")).select("word", "n", "copy.*")
    shared = F.when(F.col("backwards"), F.right("word", F.col("half"))).otherwise(F.left("word", F.col("half")))
    buckets = max(1, 4 * words.count() // BUCKET_WORDS)
    found = (dealt.withColumn("bucket", F.pmod(F.xxhash64("backwards", shared), F.lit(buckets)))
             .groupBy("bucket").applyInArrow(_search_bucket, "word string, near string, near_n long, backwards boolean"))
    start = (F.length("word") / 2).cast("int")
    again = F.col("backwards") & (F.left("word", start) == F.left("near", start))  # found from the other end too
    return found.where(~again).drop("backwards")


def spelling_variants(counts: DataFrame, shortest: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of ``counts`` (word, n) with the spellings they are likely variants of.

    Counts of a repeated word add up; null words and counts are left out, as
    are words shorter than ``shortest`` or rarer than ``least_n``. A word's
    ``form`` is its commonest near word (ties: the first by code points) if
    that is at least ``ratio`` times as common. ``root`` follows forms to the
    last one. ``n_near`` counts near words, ``form_n`` is the form's count.
    """
    words = cut_lineage(counts.where((F.length("word") >= shortest) & F.col("n").isNotNull()).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_n))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    steps = log2(max(2.0, (words.agg(F.max("n")).first()[0] or 1) / least_n)) / log2(ratio) + 1  # every form is so much commoner
    for _ in range(ceil(log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
