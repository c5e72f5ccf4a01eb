"""Text quality by attention over passages, learned from labels of whole documents.

Every passage of a text is encoded from its letters, signs and words. A gated
attention decides how much each passage counts, and the weighted mean of the
encoded passages gives the score. A document's label is thus learned without
knowing which passages earned it: one bad passage can mark a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.textscan import space_separated, text_slices, words_of

PASSAGE_WORDS = 50
#: The labelled documents a model is fitted on, and the passages of each; both are drawn by hash.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES = 8_192, 24
ENCODED, GATES, STEPS, BATCH, RATE = 16, 8, 1_200, 256, 0.01

_WORDS = space_separated()
#: Bytes that count together; those outside ASCII are the last group, white space and controls are in none.
GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "'\"`", "()[]{}", ":;-_/", "#*$%&|<>@\\^~=+"]
_GROUP = np.zeros(256, dtype=np.int64)
_GROUP[128:] = len(GROUPS) + 1
for _k, _signs in enumerate(GROUPS):
    _GROUP[list(_signs.encode())] = _k + 1
#: Shares of byte groups, mean and spread of word lengths, shares of repeated and of neighbouring equal words, single signs and long words, length.
FEATURES = len(GROUPS) + 1 + 7


def describe_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of a text column, and where each row's passages begin; a wordless text has one passage of zeros."""
    words = words_of(column, _WORDS)
    bounds = words.bounds()
    counts = np.diff(bounds)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(passages)])
    of = first[words.row] + (np.arange(len(words.row)) - bounds[words.row]) // PASSAGE_WORDS
    total = int(first[-1])
    found = np.zeros((total, FEATURES))
    if not len(of):
        return found, first
    held = np.bincount(of, minlength=total)
    size, length = np.maximum(held, 1), words.stop - words.start
    letters = np.bincount(of, length, minlength=total)
    begins = np.flatnonzero(np.diff(of, prepend=-1))
    ends = np.append(words.start[begins[1:]], words.stop[-1])
    groups = np.repeat(of[begins] * (len(GROUPS) + 2), ends - words.start[begins]) + _GROUP[words.data[words.start[0] : words.stop[-1]]]
    found[:, : len(GROUPS) + 1] = np.bincount(groups, minlength=total * (len(GROUPS) + 2)).reshape(total, -1)[:, 1:] / np.maximum(letters, 1)[:, None]
    order = np.lexsort((words.hash, of))
    again = (of[order][1:] == of[order][:-1]) & (words.hash[order][1:] == words.hash[order][:-1])
    twice = (of[1:] == of[:-1]) & (words.hash[1:] == words.hash[:-1])
    rest = found[:, len(GROUPS) + 1 :]
    rest[:, 0] = np.log1p(letters / size)
    rest[:, 1] = np.log1p(np.sqrt(np.maximum(np.bincount(of, length.astype(float) ** 2, minlength=total) / size - (letters / size) ** 2, 0)))
    rest[:, 2] = np.bincount(of[order][1:], again, minlength=total) / size
    rest[:, 3] = np.bincount(of[1:], twice, minlength=total) / size
    rest[:, 4] = np.bincount(of, length == 1, minlength=total) / size
    rest[:, 5] = np.bincount(of, length > 20, minlength=total) / size
    rest[:, 6] = np.log1p(held) / np.log1p(PASSAGE_WORDS)
    return found, first


@dataclass
class PassageModel:
    """Weights of the encoder, the attention's two gates and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def encode(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def score(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of every text, and the attention that each passage got."""
        odds, seen = _forward(self.weights, self.encode(features), first)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50))), seen["share"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    h = np.tanh(x @ w["encode"] + w["encode0"])
    view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    pull = (view * gate) @ w["attend"]
    starts, sizes = first[:-1], np.diff(first)
    pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), sizes))
    share = pull / np.repeat(np.add.reduceat(pull, starts), sizes)
    pooled = np.add.reduceat(h * share[:, None], starts)
    return pooled @ w["score"] + w["score0"][0], {"h": h, "view": view, "gate": gate, "share": share, "pooled": pooled}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    odds, seen = _forward(w, x, first)
    h, view, gate, share, pooled = (seen[k] for k in ("h", "view", "gate", "share", "pooled"))
    sizes, error = np.diff(first), (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label) / len(label)
    each = np.repeat(error, sizes)
    pull = each * share * (h @ w["score"] - np.repeat(pooled @ w["score"], sizes))
    to_view, to_gate = (pull[:, None] * w["attend"]) * gate * (1 - view**2), (pull[:, None] * w["attend"]) * view * gate * (1 - gate)
    to_h = ((each * share)[:, None] * w["score"] + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - h**2)
    return {"encode": x.T @ to_h, "encode0": to_h.sum(axis=0), "view": h.T @ to_view, "gate": h.T @ to_gate,
            "attend": (view * gate).T @ pull, "score": pooled.T @ error, "score0": error.sum(keepdims=True)}


def fit_passages(features: np.ndarray, first: np.ndarray, label: np.ndarray, seed: int = 1) -> PassageModel:
    """Fit a model to the passages of labelled texts by gradient steps (Adam) on small batches of texts."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, ENCODED), "encode0": (ENCODED,), "view": (ENCODED, GATES), "gate": (ENCODED, GATES), "attend": (GATES,), "score": (ENCODED,), "score0": (1,)}
    w = {k: draw.normal(0, 0 if k.endswith("0") else shape[0] ** -0.5, shape) for k, shape in shapes.items()}
    model = PassageModel(features.mean(axis=0), features.std(axis=0) + 0.01, w)
    x, sizes = model.encode(features), np.diff(first)
    speed, power = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        some = draw.integers(0, len(label), BATCH)
        begins = np.concatenate([[0], np.cumsum(sizes[some])])
        rows = np.arange(begins[-1]) + np.repeat(first[some] - begins[:-1], sizes[some])
        rate = RATE * (1 - step / (STEPS + 1))
        for k, slope in _gradients(w, x[rows], begins, label[some]).items():
            slope = slope + 1e-4 * w[k]
            speed[k] += 0.1 * (slope - speed[k])
            power[k] += 0.01 * (slope**2 - power[k])
            w[k] -= rate * (speed[k] / (1 - 0.9**step)) / (np.sqrt(power[k] / (1 - 0.99**step)) + 1e-8)
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch["text"]):
            part = batch.slice(low, high - low)
            features, first = describe_passages(part["text"])
            draw = np.random.default_rng(len(features))
            kept = [np.arange(a, b) if b - a <= SAMPLE_PASSAGES else np.sort(draw.choice(np.arange(a, b), SAMPLE_PASSAGES, replace=False))
                    for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part["label"], pa.array([features[k].astype(np.float32).tobytes() for k in kept], pa.binary())], names=["label", "passages"])


def learn_quality(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> PassageModel:
    """Fit a model to rows (text, label 0 or 1); null labels are left out.

    At most ``sample`` documents, drawn by a hash of their text, and
    SAMPLE_PASSAGES passages of each come to the driver. Without a label, every text scores 0.5.
    """
    rows = labelled.where("label is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    total = rows.count()
    share = min(1.0, 0.9 * sample / max(total, 1))
    drawn = rows if total <= sample else rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(sample)
    found = drawn.mapInArrow(_describe, "label int, passages binary").toPandas()
    if not len(found):
        found = {"label": np.array([0, 1]), "passages": [np.zeros(FEATURES, np.float32).tobytes()] * 2}
    parts = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES) for p in found["passages"]]
    return fit_passages(np.concatenate(parts).astype(float), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), np.asarray(found["label"], dtype=float))


def _score(model: PassageModel, names: list[str]):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                part = batch.slice(low, high - low)
                features, first = describe_passages(part["text"])
                score, share = model.score(features, first)
                most = np.array([np.argmax(share[a:b]) for a, b in zip(first[:-1], first[1:])], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([*(part[n] for n in names), pa.array(score), pa.array(np.diff(first)), pa.array(most)],
                                                 names=[*names, "quality", "n_passages", "decisive_passage"])
    return of_batches


def score_quality(docs: DataFrame, model: PassageModel, *keys: str) -> DataFrame:
    """The columns ``keys`` of every document with its quality (0 to 1), its number of passages and the one that counts most.

    Whole texts are read, PASSAGE_WORDS words a passage. Null, empty and
    wordless texts have one empty passage and score like it. Nothing but the
    text enters the score. Keys named like a result are replaced by it.
    """
    keys = [k for k in keys if k not in ("quality", "n_passages", "decisive_passage")]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keys).schema.fields)
    return docs.select(*dict.fromkeys((*keys, "text"))).mapInArrow(_score(model, keys), f"{kinds}, quality double, n_passages long, decisive_passage long")
