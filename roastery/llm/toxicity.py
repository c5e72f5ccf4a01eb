"""Toxic passages as maximum-scoring segments of word log-odds.

Every word scores the log-odds of toxic against clean training texts, smoothed
with Dirichlet priors: a word leans on its first letters, those on even odds.
Less a fixed cost per word, a scan in linear time finds all maximal segments
of a text. By extreme-value theory the best segment of ``n`` clean words
reaches a score ``s`` with a probability of at most ``n * exp(-s)``; sums over
a text's best segments and the share of toxic texts turn that into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.textscan import Words, letters_only, text_slices, words_of

#: Hashed counters for words and for word beginnings; this bounds the model's size.
COUNTERS = 1 << 20
STEM_BYTES = 4
#: Weight of the priors in words, and cost of a further word in a passage.
PRIOR_WORDS = 10.0
WORD_COST = 1.0
#: Labelled documents that words are learned from, about; beyond that they are drawn by a hash of their text.
SAMPLE_DOCUMENTS = 1 << 14

_LETTERS = letters_only()
_SHIFT = np.uint64(44)
PASSAGES = "array<struct<first_word: int, last_word: int, score: double>>"


def _counters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return (words.hash >> _SHIFT).astype(np.int64), (words.stem >> _SHIFT).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, 2, COUNTERS), dtype=np.int64)  # label, words or stems, counter
    for batch in batches:
        for low, high in text_slices(batch["text"]):
            part = batch.slice(low, high - low)
            words = words_of(part["text"], _LETTERS, STEM_BYTES)
            toxic = part["toxic"].to_numpy(zero_copy_only=False)[words.row] == 1
            for kind, counter in enumerate(_counters(words)):
                totals[1, kind] += np.bincount(counter[toxic], minlength=COUNTERS)
                totals[0, kind] += np.bincount(counter[~toxic], minlength=COUNTERS)
    label, kind, counter = np.nonzero(totals)
    for at in range(0, len(label), 1 << 16):
        k = slice(at, at + (1 << 16))
        yield pa.RecordBatch.from_arrays([pa.array(x[k]) for x in (label, kind, counter, totals[label, kind, counter])],
                                         names=["label", "kind", "counter", "n"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per counter as two byte strings a batch."""
    for batch in batches:
        label, kind, counter, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        place = ((label * 2 + kind) * COUNTERS + counter).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (place, n.astype(np.int64))], names=["place", "n"])


@dataclass
class ToxicWords:
    """Rates of word counters in clean and toxic texts, and the odds of word beginnings."""

    rates: np.ndarray
    stem_share: np.ndarray
    prior_rate: float
    toxic_share: float

    def log_odds(self, words: Words) -> np.ndarray:
        word, stem = _counters(words)
        share = self.stem_share[stem]
        return np.log((self.rates[1, word] + self.prior_rate * share) / (self.rates[0, word] + self.prior_rate * (1 - share)))


def learn_toxic_words(labelled: DataFrame) -> ToxicWords:
    """Count the words of rows (text, toxic 0 or 1), of SAMPLE_DOCUMENTS at most, about.

    Only sums per hashed counter come back: 12 bytes for each of at most 4 * COUNTERS.
    """
    labelled = labelled.where("text is not null and toxic is not null")
    share = SAMPLE_DOCUMENTS / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        _count, "label long, kind long, counter long, n long").groupBy("label", "kind", "counter").agg(F.sum("n").alias("n"))
    totals = np.zeros((2, 2, COUNTERS))
    for place, n in counts.mapInArrow(_pack, "place binary, n binary").toLocalIterator():
        totals.reshape(-1)[np.frombuffer(place, np.uint32)] = np.frombuffer(n, np.int64)
    size = np.maximum(totals[:, 0].sum(axis=1), 1)
    prior = PRIOR_WORDS / size.sum()
    rates = totals / size[:, None, None]
    toxic, rows = labelled.agg(F.sum((F.col("toxic") == 1).cast("int")), F.count("*")).first()
    return ToxicWords(rates[:, 0].astype(np.float32), ((rates[1, 1] + prior / 2) / (rates[:, 1].sum(axis=0) + prior)).astype(np.float32),
                      prior, ((toxic or 0) + 0.5) / (rows + 1))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), in order, found in linear time.

    None of them can be extended or shortened to score more. Only words with a
    positive score are visited; running sums bridge the rest. Every segment
    links to the nearest earlier one that began at a smaller sum, so none is
    passed over twice.
    """
    total = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum up to its end, link
    for k in np.flatnonzero(scores > 0).tolist():
        first, before, upto = k, float(total[k] - scores[k]), float(total[k])
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= upto:
                break
            first, _, before, _, further = found[link]
            del found[link:]
            link = further
        found.append((first, k, before, upto, link))
    return [(first, last, upto - before) for first, last, before, upto, _ in found]


def evidence(scores: list[float], words: int) -> float:
    """Log-odds that a text's best segments are no chance finds among ``words`` clean words."""
    gains = np.sort(np.array(scores or [0.0]))[::-1] - np.log(max(words, 1))
    ranks = np.arange(1, len(gains) + 1)
    return float((np.cumsum(gains) + np.cumsum(np.log(ranks))).max())


def _score(model: ToxicWords, names: list[str]):
    start = np.log(model.toxic_share / (1 - model.toxic_share))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                part = batch.slice(low, high - low)
                words = words_of(part["text"], _LETTERS, STEM_BYTES)
                scores, bounds = model.log_odds(words) - WORD_COST, words.bounds()
                risky = np.unique(words.row[scores > 0])
                sizes = np.diff(bounds)
                odds, passages = start - np.log(np.maximum(sizes, 1)), [[] for _ in range(len(part))]
                for row in risky.tolist():
                    found = maximal_segments(scores[bounds[row] : bounds[row + 1]].astype(np.float64))
                    odds[row] = start + evidence([s for _, _, s in found], int(sizes[row]))
                    passages[row] = [{"first_word": a, "last_word": b, "score": s} for a, b, s in found if s > np.log(sizes[row])]
                kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in names), pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700)))), pa.array(passages, kind)],
                    names=[*names, "toxicity", "passages"])
    return of_batches


def score_toxicity(docs: DataFrame, model: ToxicWords, *keys: str) -> DataFrame:
    """The columns ``keys`` of every document with its toxicity (0 to 1) and significant passages.

    Whole texts are scanned. Passages name their first and last word, counting
    runs of letters from 0. Null, empty and wordless texts score the share of
    toxic texts and have no passage. Nothing but the text enters the score.
    Keys named like a result are replaced by it.
    """
    keys = [k for k in keys if k not in ("toxicity", "passages")]
    kept = docs.select(*dict.fromkeys((*keys, "text")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keys).schema.fields)
    return kept.mapInArrow(_score(model, keys), f"{kinds}, toxicity double, passages {PASSAGES}")
