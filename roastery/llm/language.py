"""Language spans of mixed texts, by Viterbi over word scores with a penalty for switching.

Words score the log-likelihood of their letter groups under every learned
language. The script of a word narrows the languages it may belong to. The
best labelling of a text's words is found for many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.textscan import letters_only, text_buffers, text_slices, words_of

#: Hashed counters of letter groups (three bytes) per language; this bounds the model's size.
GROUPS = 1 << 16
#: Log-likelihood that a change of language must gain.
SWITCH_COST = 15.0
#: First code point of each script range; a word's first character names its script.
SCRIPT_STARTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
    "Indic": 0x0900, "Thai": 0x0E00, "Lao": 0x0E80, "Tibetan": 0x0F00, "Myanmar": 0x1000, "Georgian": 0x10A0,
    "Hangul Jamo": 0x1100, "Ethiopic": 0x1200, "Khmer": 0x1780, "Latin additions": 0x1E00, "Greek additions": 0x1F00,
    "Kana": 0x3040, "Han": 0x3400, "Hangul": 0xAC00, "Other": 0xD7B0,
}
#: A language uses a script if this share of its words does.
SCRIPT_SHARE = 0.001

#: Characters outside ASCII that are no letters or their marks: they part words, as ASCII signs do.
SIGNS = r"[^\p{L}\p{M}\x00-\x7F]+"

_LETTERS = letters_only()
_STARTS = np.array([*SCRIPT_STARTS.values()])
SPANS = "array<struct<first_word: int, words: int, lang: string>>"


@dataclass
class _Scan:
    """Words of a text column: their row, first byte, script, and the letter group at every byte (0 between words)."""

    row: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    script: np.ndarray
    groups: np.ndarray
    bounds: np.ndarray


def _scan(texts: pa.Array) -> _Scan:
    texts = pc.replace_substring_regex(texts, SIGNS, " ")
    words = words_of(texts, _LETTERS)
    data, starts = text_buffers(texts)
    low, high = int(starts[0]), int(starts[-1])
    folded = np.concatenate([[0], _LETTERS[data[low:high]], [0]]).astype(np.uint32)
    before, after = folded[:-2].copy(), folded[2:].copy()
    edges = starts[(starts > low) & (starts < high)] - low
    before[edges], after[edges - 1] = 0, 0  # texts lie side by side
    groups = ((before << 16 | folded[1:-1] << 8 | after) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)
    groups[folded[1:-1] == 0] = 0
    head = [np.append(data[low:high], [0, 0, 0])[words.start - low + k].astype(np.int64) for k in range(3)]
    point = np.where(head[0] < 0x80, head[0], np.where(head[0] < 0xE0, (head[0] & 0x1F) << 6 | head[1] & 0x3F, np.where(
        head[0] < 0xF0, (head[0] & 0x0F) << 12 | (head[1] & 0x3F) << 6 | head[2] & 0x3F, 0xFFFF)))
    return _Scan(words.row, words.start - low, words.stop - words.start, np.searchsorted(_STARTS, point, "right") - 1, groups, words.bounds())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for low, high in text_slices(batch["text"]):
            part = batch.slice(low, high - low)
            langs, code = np.unique(np.array(part["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
            scan = _scan(part["text"])
            for k, lang in enumerate(langs.tolist()):
                own = code[scan.row] == k
                flags = np.zeros(len(scan.groups) + 1, dtype=np.int8)
                flags[scan.begin[own]] += 1
                np.add.at(flags, scan.begin[own] + scan.size[own], -1)
                groups = scan.groups[np.cumsum(flags[:-1]) > 0]
                found = np.concatenate([np.bincount(groups, minlength=GROUPS), np.bincount(scan.script[own], minlength=len(_STARTS))])
                totals[lang] = totals.get(lang, 0) + found
    for lang, found in totals.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                         names=["lang", "counter", "n"])


@dataclass
class Languages:
    """Log-likelihood of letter groups and possible scripts, by language."""

    names: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def learn_languages(labelled: DataFrame) -> Languages:
    """Count letter groups of rows (text, lang). What comes back is bounded by GROUPS per language."""
    counts = labelled.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        _count, "lang string, counter long, n long").groupBy("lang", "counter").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    totals = np.zeros((len(names), GROUPS + len(_STARTS)))
    totals[np.searchsorted(names, counts["lang"]) if names else [], counts["counter"].astype(int)] = counts["n"]
    groups, scripts = totals[:, :GROUPS] + 0.1, totals[:, GROUPS:]
    weights = np.log(groups / groups.sum(axis=1, keepdims=True)).astype(np.float32)
    weights[:, 0] = 0
    return Languages(names, weights, scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch_cost: float) -> np.ndarray:
    """For every word its label on the best path of its text.

    ``scores`` has a row for each word and a column for each label; text k has
    the words from ``bounds[k]`` to ``bounds[k + 1]``. All texts advance word
    by word together, the longest ones first in order.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1 if len(sizes) else 1), "right")
    came, switched = np.zeros(len(scores), dtype=np.int32), np.zeros(scores.shape, dtype=bool)
    state = np.zeros((len(sizes), scores.shape[1]))
    for step, n in enumerate(alive.tolist()):
        now, at = state[:n], first[:n] + step
        if step:
            best = now.argmax(axis=1)
            other = now[np.arange(n), best] - switch_cost
            came[at], switched[at] = best, now < other[:, None]
            np.maximum(now, other[:, None], out=now)
        now += scores[at]
    labels, label = np.zeros(len(scores), dtype=np.int32), state.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        at = first[: alive[step]] + step
        labels[at] = own = label[: alive[step]]
        label[: alive[step]] = np.where(switched[at, own], came[at], own)
    return labels


def _identify(model: Languages, names: list[str]):
    usual = (np.exp(model.weights[:, 1:]) * model.weights[:, 1:]).sum(axis=1)  # log-likelihood of a letter group in a text of the language

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([*model.names, "und"], pa.string())
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                part = batch.slice(low, high - low)
                scan, n = _scan(part["text"]), len(part)
                lettered = pc.match_substring_regex(part["text"], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                if len(scan.row) and model.names:
                    scores = np.stack([np.add.reduceat(w[scan.groups], scan.begin) for w in model.weights], axis=1)
                    fits = model.scripts.T[scan.script]
                    scores[~fits & fits.any(axis=1, keepdims=True)] -= 1e4
                    labels = best_labels(scores, scan.bounds, SWITCH_COST)
                    gained = scores[np.arange(len(labels)), labels] - scan.size * usual[labels]
                else:
                    labels = np.zeros(len(scan.row), dtype=np.int32) + len(model.names)
                    gained = np.zeros(len(scan.row))
                sizes = np.bincount(scan.row * len(known) + labels, scan.size, n * len(known)).reshape(n, len(known))
                best = np.where(lettered, sizes.argmax(axis=1), len(model.names))
                share = np.where(lettered & (best < len(model.names)), sizes.max(axis=1) / np.maximum(sizes.sum(axis=1), 1), 0.0)
                fit = np.bincount(scan.row, gained, n) / np.maximum(np.bincount(scan.row, scan.size, n), 1)
                change = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(scan.row, prepend=-1)) if len(labels) else np.zeros(0, int)
                spans = pa.StructArray.from_arrays(
                    [pa.array((change - scan.bounds[scan.row[change]]).astype(np.int32)),
                     pa.array(np.diff(change, append=len(labels)).astype(np.int32)), known.take(pa.array(labels[change]))],
                    names=["first_word", "words", "lang"])
                ends = np.searchsorted(scan.row[change], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in names), known.take(pa.array(best)), pa.array(share), pa.array(fit), pa.ListArray.from_arrays(pa.array(ends), spans)],
                    names=[*names, "language", "language_share", "language_fit", "spans"])
    return of_batches


def identify_languages(docs: DataFrame, model: Languages, *keys: str) -> DataFrame:
    """The columns ``keys`` of every document with its main language, that language's share and all spans.

    Whole texts are read. A span names its first word, counting runs of
    letters from 0, and its number of words. The main language holds most
    letters; its share of them is the score. language_fit is the log-likelihood
    a letter beyond what is usual in the languages found: about 0 in their own
    texts, far below in texts of none of them. A null text and one without a
    letter are ``und`` with share 0. Ties go to the first language by name. Keys named like
    a result are replaced by it.
    """
    keys = [k for k in keys if k not in ("language", "language_share", "language_fit", "spans")]
    kept = docs.select(*dict.fromkeys((*keys, "text")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keys).schema.fields)
    return kept.mapInArrow(_identify(model, keys), f"{kinds}, language string, language_share double, language_fit double, spans {SPANS}")
