"""SentencePiece encoding and decoding as a weighted finite-state transducer.

A model file is compiled once per worker: character rewrites, pieces and byte
fallback become arcs with weights. Each segment of a text is composed with
them, and its tokens are the shortest path in the tropical semiring (weights
add along a path, the least path wins). A unigram model weighs an arc by its
piece's negative log-probability. A merge (BPE) model has arcs of weight zero
between pieces that its merges would leave side by side and of infinite weight
between all others, which leaves one finite path: the merged text.

No piece continues after a space, so segments are independent and the path of
a repeated segment is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.llm.textscan import run_positions, text_slices

SPACE = "▁"
#: Bytes of segments and paths, and pairs of pieces, that a worker remembers before it starts afresh.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 64 << 20, 1 << 17
#: Bytes of text, or tokens, that a worker takes at a time.
TEXT_BYTES, TOKENS = 1 << 20, 1 << 18
_SEGMENTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Rewrites:
    """A normaliser's rules, compiled into arcs from a text's first characters to the longest rule that they open."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.single = str.maketrans({k: v for k, v in rules.items() if len(k) == 1})
        self.longest: dict[str, int] = {}
        for source in rules:
            if len(source) > 1:
                self.longest[source[0]] = max(len(source), self.longest.get(source[0], 0))
        self.opens = re.compile(f"[{re.escape(''.join(self.longest))}]") if self.longest else None

    def __call__(self, text: str) -> str:
        if not self.opens or not self.opens.search(text):
            return text.translate(self.single)
        parts, done = [], 0
        for start in self.opens.finditer(text):
            at = start.start()
            if at < done:
                continue
            for end in range(at + self.longest[text[at]], at + 1, -1):
                if (new := self.rules.get(text[at:end])) is not None:
                    parts += text[done:at].translate(self.single), new
                    done = min(end, len(text))
                    break
        return "".join([*parts, text[done:].translate(self.single)])


class PieceTransducer(dict):
    """Arcs of one model; as a mapping, the tokens of each segment asked for so far.

    ``pieces`` holds (text, score) in id order, with a score of None where a
    piece never matches text. ``byte_ids`` are the 256 byte fallback ids, or
    empty to use ``unknown``. ``rewrites`` maps characters and their sequences
    to replacements, of which the longest applies. ``whole`` are the pieces
    that always stay whole wherever a text has them.
    """

    def __init__(self, pieces: list[tuple[str, float | None]], *, merges: bool, byte_ids: list[int], unknown: int,
                 rewrites: dict[str, str] | None = None, whole: dict[str, int] | None = None, dummy_prefix: bool = True, squeeze: bool = False):
        super().__init__()
        self.whole, self.held = {text: np.int32(k).tobytes() for text, k in (whole or {}).items()}, 0
        self.cut_whole = re.compile(f"({'|'.join(map(re.escape, sorted(self.whole, key=len, reverse=True)))})") if whole else None
        self.texts = [text for text, _ in pieces]
        self.scores = {text: score for text, score in pieces if score is not None}
        self.ids = {text: k for k, (text, score) in enumerate(pieces) if score is not None}
        self.codes = {text: np.int32(k).tobytes() for text, k in self.ids.items()}
        self.merges, self.byte_ids, self.unknown = merges, byte_ids, unknown
        self.rewrites = Rewrites(rewrites) if rewrites else None
        self.dummy_prefix, self.squeeze = dummy_prefix, squeeze
        self.worst = min(self.scores.values(), default=0.0) - 10.0
        self.apart, self.edge, self.halves = lru_cache(REMEMBERED_PAIRS)(self._apart), lru_cache(REMEMBERED_PAIRS)(self._edge), cache(self._halves)
        self.endings = {text[k:]: False for text in self.ids for k in range(len(text))}
        self.endings |= {text: True for text in self.ids if not merges or self.halves(text)}

    @classmethod
    def from_model(cls, data: bytes) -> PieceTransducer:
        """Compile a serialised SentencePiece model of the unigram or merge kind."""
        from sentencepiece import SentencePieceNormalizer

        proto, model = _parsed(data)
        kinds, how = proto.ModelProto.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type not in (proto.TrainerSpec.UNIGRAM, proto.TrainerSpec.BPE):
            raise ValueError("only unigram and merge models are supported")
        return cls([(p.piece, p.score if p.type == kinds.NORMAL else None) for p in model.pieces],
                   merges=model.trainer_spec.model_type == proto.TrainerSpec.BPE,
                   byte_ids=[k for k, p in enumerate(model.pieces) if p.type == kinds.BYTE],
                   unknown=next(k for k, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN),
                   rewrites=dict(SentencePieceNormalizer(normalizer_spec=how).decompile()) if how.precompiled_charsmap else None,
                   whole={p.piece: k for k, p in enumerate(model.pieces) if p.type == kinds.USER_DEFINED},
                   dummy_prefix=how.add_dummy_prefix, squeeze=how.remove_extra_whitespaces)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None if merging never makes it."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])]
            at = joined.index(max(joined))
            if joined[at] == -inf:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stand at one edge while ``piece`` is merged, each with the score of the merge that ends it."""
        found = [(piece, -inf)]
        while len(piece) > 1:
            whole, piece = piece, self.halves(piece)[side]
            found.append((piece, self.scores[whole]))
        return found

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging never crosses the border between two neighbouring pieces.

        A merge across it happens when it scores better than the merges that
        end either neighbour; at equal scores the one further left goes first.
        """
        return not any(score > ends_a and score >= ends_b
                       for a, ends_a in self.edge(left, 1) for b, ends_b in self.edge(right, 0)
                       if (score := self.scores.get(a + b)) is not None)

    def _arcs(self, segment: str, end: int) -> list[str]:
        """The pieces that end at a position, shortest first; a character without a piece stands for itself."""
        found, start = [], end - 1
        while start >= 0 and (whole := self.endings.get(piece := segment[start:end])) is not None:
            if whole:
                found.append(piece)
            start -= 1
        return found if found and len(found[0]) == 1 else [segment[end - 1], *found]

    def _extend(self, best: list[tuple[float, str]], segment: str, known: int) -> None:
        """Find the least path to every position of a segment after the first ``known`` ones.

        ``best`` holds each position's weight and last piece.
        """
        for end in range(known + 1, len(segment) + 1):
            best.append(min((best[end - len(p)][0] - self.scores.get(p, self.worst), p) for p in self._arcs(segment, end)))

    def _extend_merged(self, best: list[tuple[float, str]], segment: str, known: int) -> None:
        """The same for a merge model, where one path to each position has a finite weight."""
        apart, endings = self.apart, self.endings.get
        for end in range(known + 1, len(segment) + 1):
            start = end - 1
            piece = last = segment[start]
            while (whole := endings(piece)) is not None or piece is last:
                if (whole or piece is last) and (not start or apart(best[start][1], piece)):
                    break
                start -= 1
                piece = segment[start:end]
            best.append((0.0, piece))

    def learn(self, segments: set[str]) -> None:
        """Find the tokens of segments; neighbours in sorted order share the paths of their common beginning."""
        extend = self._extend_merged if self.merges else self._extend
        best, last = [(0.0, "")], ""
        for segment in sorted(segments):
            known = len(last)
            while not segment.startswith(last[:known]):
                known -= 1
            del best[known + 1 :]
            extend(best, segment, known)
            last, end, found = segment, len(segment), []
            while end:
                piece = best[end][1]
                end -= len(piece)
                found.append(self.codes.get(piece) or self._fallback(piece))
            self[segment] = b"".join(reversed(found))

    def _fallback(self, character: str) -> bytes:
        """The tokens of a character without a piece."""
        ids = [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]
        self.codes[character] = np.array(ids, dtype=np.int32).tobytes()
        return self.codes[character]

    def segments(self, text: str | None) -> list[str]:
        """A text's segments after the rewrites: spaces with the characters up to the next space, and pieces that stay whole."""
        text = text or ""
        if self.rewrites:
            parts = self.cut_whole.split(text) if self.whole else [text]
            text = "".join(part if k % 2 else self.rewrites(part) for k, part in enumerate(parts))
        text = text.replace(" ", SPACE)
        if self.squeeze:
            text = re.sub(f"{SPACE}+", SPACE, text.strip(SPACE))
        text = SPACE + text if text and self.dummy_prefix else text
        if not self.whole:
            return _SEGMENTS.findall(text)
        return [x for k, part in enumerate(self.cut_whole.split(text)) for x in ([part] if k % 2 else _SEGMENTS.findall(part))]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; none for an empty or missing one."""
        cut = [self.segments(text) for text in texts]
        new = set().union(*cut).difference(self)
        size = 250 * len(new) + 5 * sum(map(len, new))
        if self.held + size > REMEMBERED_BYTES:
            self.clear()
            new, self.held = set().union(*cut), 0
        self.held += size
        self.learn(new.difference(self.whole))
        self.update(self.whole)
        return [np.frombuffer(b"".join(map(self.__getitem__, x)), dtype=np.int32) for x in cut]


class PieceTexts:
    """The text that each token stands for, to decode whole columns at a time."""

    def __init__(self, data: bytes):
        proto, model = _parsed(data)
        kinds = proto.ModelProto.SentencePiece
        texts = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                 else p.piece.replace(SPACE, " ").encode() if p.type in (kinds.NORMAL, kinds.USER_DEFINED)
                 else " ⁇ ".encode() if p.type == kinds.UNKNOWN else b"" for p in model.pieces]
        self.sizes = np.array([len(t) for t in texts])
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.dummy_prefix = model.normalizer_spec.add_dummy_prefix

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """One text for the ids between each pair of bounds; bytes that are no UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        data = self.bytes[run_positions(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        texts = (data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        return [t[1:] if self.dummy_prefix and t[:1] == " " else t for t in texts]


def _parsed(data: bytes):
    from sentencepiece import sentencepiece_model_pb2 as proto

    return proto, proto.ModelProto.FromString(data)


@cache
def _compiled(model: bytes) -> PieceTransducer:
    return PieceTransducer.from_model(model)


@cache
def _texts(model: bytes) -> PieceTexts:
    return PieceTexts(model)


def _model_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns n_tokens and token_ids (array of int) of each whole text.

    The model file is read where this is called and sent to the workers with
    the job. Null and empty texts have no tokens. Columns of these names that
    ``docs`` has already are replaced.
    """
    model = _model_bytes(model_path)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _compiled(model)
        for batch in batches:
            for low, high in text_slices(batch[text], TEXT_BYTES):
                part = batch.slice(low, high - low)
                ids = pieces.encode(part[text].to_pylist())
                counts = np.array([len(x) for x in ids], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], counts.cumsum()]).astype(np.int32)),
                                                  pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(counts), tokens], names=out.names)

    kept = docs.drop("n_tokens", "token_ids")
    out = F.lit(0).alias("n_tokens"), F.array(F.lit(0)).alias("token_ids")
    out = kept.select("*", *out).schema
    return kept.mapInArrow(of_batches, out)


def decode_pieces(tokens: DataFrame, model_path: str, ids: str = "token_ids", to: str = "text") -> DataFrame:
    """``tokens`` with the text of each row's token ids in column ``to``; null ids give an empty text."""
    model = _model_bytes(model_path)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _texts(model)
        for batch in batches:
            column = batch[ids].fill_null([]) if batch[ids].null_count else batch[ids]
            bounds, values, low = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False), 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + TOKENS, "right")) - 1)
                texts = pieces.decode(values[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low])
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*(part[n] for n in kept), pa.array(texts, pa.string())], names=[*kept, to])
                low = high

    kept = [c for c in tokens.columns if c != to]
    return tokens.mapInArrow(of_batches, tokens.select(*kept, F.lit("").alias(to)).schema)
