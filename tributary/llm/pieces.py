"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is cut into marked words (a word with the space mark before it), over
whose ends no piece reaches. Distinct words are sorted, so that neighbours
share long prefixes, and searched depth-first like a trie: the best last piece
of every prefix is kept on a stack and reused by all words that begin alike.

In a merge model (BPE) a piece may only follow another if merging the two
texts together would give exactly these two pieces. This leaves one way to
reach each prefix, and the pieces are those that the merges produce. In a
unigram model any piece may follow any other, and the highest score wins.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain
from math import inf
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

MARK = "▁"
#: Words whose pieces a task remembers, their characters at most, and characters
#: that it cuts at a time. In text without spaces a word is a whole passage, which
#: hardly comes again.
_REMEMBERED, _WORD = 250_000, 48
_CUT = 2_000_000


@dataclass
class PieceModel:
    ids: dict[str, int]
    scores: dict[str, float]
    bytes_: list[int]  # ids of the pieces that stand for single bytes
    texts: np.ndarray  # by id, with one character for each UTF-8 byte
    merges: bool
    unknown: int
    name: str
    #: The fragments that stand at the left and right edge of a piece while it is
    #: merged, each with its rank; lower ranks merge first.
    starts: dict[str, tuple] = field(default_factory=dict)
    ends: dict[str, tuple] = field(default_factory=dict)
    reach: dict[str, int] = field(default_factory=dict)  # the longest piece that ends in three characters


class Neighbours(dict):
    """Whether merging the text of two pieces keeps the two apart.

    Fragments grow in the order of their ranks; the pieces stay apart if at no
    time the fragments that meet would merge before either of them grows."""

    def __init__(self, model: PieceModel):
        self._model = model

    def __missing__(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        scores = self._model.scores
        a = self._model.ends.get(left, ((-inf, left),))
        b = self._model.starts.get(right, ((-inf, right),))
        i, j, apart = 0, 0, True
        while left:
            next_a = a[i + 1][0] if i + 1 < len(a) else inf
            next_b = b[j + 1][0] if j + 1 < len(b) else inf
            across = -scores.get(a[i][1] + b[j][1], -inf)
            if across < next_a and across <= next_b:
                apart = False
                break
            if next_a == next_b == inf:
                break
            i, j = (i + 1, j) if next_a <= next_b else (i, j + 1)
        if len(self) >= _REMEMBERED:
            self.clear()
        self[intern(left), intern(right)] = apart  # one copy of each piece's text
        return apart


def _last_merge(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """The two parts that the merges join last; None if they never make it."""
    parts = list(piece)
    while len(parts) > 2:
        best = max(((scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores), default=None)
        if best is None:
            return None
        i = -best[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a model file; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        content = f.read()
    proto = model_file.ModelProto.FromString(content)
    norm = proto.normalizer_spec
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
        raise ValueError("only models that leave the text as it is and mark its first word are supported")
    kinds = model_file.ModelProto.SentencePiece
    normal = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    merges = proto.trainer_spec.model_type == model_file.TrainerSpec.BPE
    scores = {p: s for p, (_, s) in normal.items()}
    texts = [
        bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.encode() if p.type == kinds.NORMAL
        else b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else b""
        for p in proto.pieces
    ]
    bytes_ = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
    model = PieceModel({p: i for p, (i, _) in normal.items()}, scores, bytes_, np.array([t.decode("latin-1") for t in texts], object), merges, unknown, sha256(content).hexdigest())
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in normal):
        raise ValueError("a piece reaches over the end of a word")
    if merges:
        for piece in sorted(normal, key=len):
            if len(piece) > 1:
                parts = _last_merge(piece, scores)
                if parts is None:
                    del model.ids[piece]
                    continue
                whole = (-scores[piece], piece)
                model.ends[piece] = (*model.ends.get(parts[1], ((-inf, parts[1]),)), whole)
                model.starts[piece] = (*model.starts.get(parts[0], ((-inf, parts[0]),)), whole)
    for piece in model.ids:
        if len(piece) > 2:
            model.reach[piece[-3:]] = max(len(piece), model.reach.get(piece[-3:], 3))
    return model


def segment_words(model: PieceModel, words: list[str], allowed: Neighbours) -> Iterator[tuple[str, bytes]]:
    """Each of the sorted, distinct words, given without their first mark, with
    the ids of its pieces as 32-bit numbers in a row.

    Stacks hold, for every prefix of the present word, the last piece of the
    best way to it and that way's forward score. A character that no piece has
    stands for itself and is written as its UTF-8 bytes."""
    ids, merges, score_of, reach = model.ids, model.merges, model.scores.get, model.reach.get
    lasts, scores, before = [""], [0.0], ""
    for bare in words:
        word, common = MARK + bare, 0
        for a, b in zip(before, word):
            if a != b:
                break
            common += 1
        del lasts[common + 1 :], scores[common + 1 :]
        for end in range(common + 1, len(word) + 1):
            longest = reach(word[end - 3 : end], 2) if end > 2 else end
            first = end - longest if end > longest else 0
            if merges:  # one way leads to each prefix, so there are no scores to compare
                for start in range(first, end - 1):
                    piece = word[start:end]
                    if piece in ids and allowed[lasts[start], piece]:
                        break
                else:
                    piece = word[end - 1]
                lasts.append(piece)
                continue
            top, best = max((scores[i] + score_of(word[i:end], -1e4 if i == end - 1 else -inf), word[i:end]) for i in range(first, end))
            lasts.append(best)
            scores.append(top)
        before, at, found = word, len(word), []
        while at:
            piece = lasts[at]
            at -= len(piece)
            if piece in ids:
                found.append(ids[piece])
            elif model.bytes_:
                found += [model.bytes_[b] for b in reversed(piece.encode("utf-8", "replace"))]
            else:
                found.append(model.unknown)
        found.reverse()
        yield bare, array("i", found).tobytes()


#: By model, what a Python process has found out and its later tasks use too: the
#: pieces of words, the words among them that came up again, and neighbours.
_found: dict[str, tuple[dict[str, bytes], set[str], Neighbours]] = {}
_RUNS = re.compile(f"{MARK}+[^{MARK}]*")


def cut_words(text: str) -> list[str]:
    """The text's marked words, each without its first mark."""
    if not text:
        return []
    if "  " in text or MARK in text or text[-1] == " " or text[0] == " ":
        return [run[1:] for run in _RUNS.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


def _encode(model: PieceModel, texts: list[str]) -> Iterator[np.ndarray]:
    known, again, allowed = _found.setdefault(model.name, ({}, set(), Neighbours(model)))
    cut = [cut_words(t) for t in texts]
    distinct = set(chain.from_iterable(cut))
    if len(known) > _REMEMBERED:  # forget what was met in one place only
        for w in known.keys() - again:
            del known[w]
        again.clear()
    new = sorted(w for w in distinct if w not in known)
    again.update(distinct.difference(new))
    known.update(segment_words(model, new, allowed))
    for words in cut:
        yield np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
    for w in [w for w in new if len(w) > _WORD]:
        del known[w]


def _encode_all(model: PieceModel, texts: pd.Series) -> list[np.ndarray]:
    """Cuts a bounded number of characters at a time, and at least one text."""
    out, some, size = [], [], 0
    for t in texts:
        some.append(t)
        size += len(t)
        if size > _CUT:
            out += _encode(model, some)
            some, size = [], 0
    return [*out, *_encode(model, some)]


def _decode(model: PieceModel, ids: np.ndarray) -> str:
    text = "".join(model.texts[ids].tolist()).encode("latin-1").decode("utf-8", "replace")
    return text.replace(MARK, " ").removeprefix(" ")


def _share(model: PieceModel):
    """One copy of the model for each Python process, not for each task."""
    return SparkSession.active().sparkContext.broadcast(model)


def encode(model: PieceModel, text: Column) -> Column:
    """The ids of each text's pieces; none for an empty text, null for null."""
    shared = _share(model)

    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(_encode_all(shared.value, texts), dtype=object)

    return F.when(text.isNotNull(), of(F.coalesce(text, F.lit(""))))


def decode(model: PieceModel, ids: Column) -> Column:
    """The text that the pieces make; null for null. Bytes that are not valid
    UTF-8 become replacement characters."""
    shared = _share(model)

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series([_decode(shared.value, i) for i in rows], dtype=object)

    return F.when(ids.isNotNull(), of(F.coalesce(ids, F.array().cast("array<int>"))))


def encode_and_decode(model: PieceModel, text: Column) -> Column:
    """A struct of ``pieces``, as ``encode`` gives them, and ``decoded``, the text
    that they decode to; null for null. One pass in one Python process."""
    shared = _share(model)

    @F.pandas_udf("pieces array<int>, decoded string")
    def of(texts: pd.Series) -> pd.DataFrame:
        ids = _encode_all(shared.value, texts)
        decoded = pd.Series([_decode(shared.value, i) for i in ids], dtype=object)
        return pd.DataFrame({"pieces": pd.Series(ids, dtype=object), "decoded": decoded})

    return F.when(text.isNotNull(), of(F.coalesce(text, F.lit(""))))
