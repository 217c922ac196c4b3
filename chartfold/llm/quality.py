"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from features of the line and of its two
neighbours. The chance of each line to be good, weighted by the line's length,
adds up to the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartfold.llm.texts import map_texts

#: Kinds of bytes whose shares describe a line: capitals, small letters, digits, white space, sentence marks, other marks.
_KINDS = 6
_KIND = np.array(
    [
        0 if 65 <= b <= 90
        else 1 if b >= 128 or 97 <= b <= 122
        else 2 if 48 <= b <= 57
        else 3 if b <= 32
        else 4 if chr(b) in ".,;:'\"-?()"
        else 5
        for b in range(256)
    ],
    np.uint8,
)
#: Shares of a line at which a feature sets in, and lengths likewise.
_SHARES = np.array([0.0, 0.01, 0.03, 0.08, 0.2, 0.5])
_LENGTHS = np.array([0, 20, 60, 150, 400, 1500])
_WIDTH = (_KINDS + 1) * len(_SHARES) + len(_LENGTHS) + 8
FEATURES = 3 * _WIDTH + 1


def line_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and the number of lines per text (at least one)."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    counts = np.diff(np.searchsorted(ends, np.append(-1, np.cumsum([len(t) + 1 for t in texts]) - 1), side="right"))
    kinds = _KIND[data]
    size = np.maximum(lengths, 1)[:, None]
    shares = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(_KINDS)], axis=1)
    shares[:, 3] -= 1  # the line's own end
    words = (shares[:, 3] + 1)[:, None]
    own = [shares[:, k : k + 1] / size > _SHARES for k in range(_KINDS)]
    own += [_repeats(data, kinds, starts)[:, None] / words > _SHARES]
    own += [lengths[:, None] > _LENGTHS, size / words > np.array([2, 4, 5, 6, 7, 8, 10, 15])]
    own = np.concatenate(own, axis=1)
    first = np.cumsum(counts) - counts
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first] = False
    after[first + counts - 1] = False
    return np.concatenate([own, before, after, np.ones((len(own), 1), bool)], axis=1), lengths, counts


def _repeats(data: np.ndarray, kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Words per line that look like the word before: equal in length and in first, middle and last byte."""
    edges = np.flatnonzero(np.diff(np.append(True, kinds == 3)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(len(lines), np.int64)
    like = np.ones(len(starts), bool)
    for part in (ends - starts, data[starts], data[(starts + ends) // 2], data[ends - 1]):
        like[1:] &= part[1:] == part[:-1]
    like[0] = False
    return np.bincount(np.searchsorted(lines, starts[like], side="right") - 1, minlength=len(lines))


@dataclass
class LineField:
    """Weights of the field: features for a bad line, and gains for one label following another (0 good, 1 bad)."""

    weights: np.ndarray
    follows: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def bad_chances(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginal chance of every line to be bad, and the expected number of each label pair."""
        scores = np.zeros((len(features), 2))
        scores[:, 1] = features @ self.weights
        order = np.argsort(-counts, kind="stable")
        first, counts = (np.cumsum(counts) - counts)[order], counts[order]
        follows = np.exp(self.follows)
        gain = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward, backward = gain.copy(), np.ones_like(gain)
        steps = [first[: np.searchsorted(-counts, -t, side="left")] + t for t in range(1, counts.max(initial=1))]
        for at in steps:  # all texts that have a further line take one step together
            forward[at] *= forward[at - 1] @ follows
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for at in reversed(steps):
            backward[at - 1] = (backward[at] * gain[at]) @ follows.T
            backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        if steps:
            at = np.concatenate(steps)
            both = forward[at - 1][:, :, None] * follows * (backward[at] * gain[at])[:, None, :]
            pairs = (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return chance[:, 1], pairs

    def good_shares(self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean chance of each text's lines to be good."""
        weight = lengths + 1.0
        first = np.cumsum(counts) - counts
        good = weight * (1 - self.bad_chances(features, counts)[0])
        return np.add.reduceat(good, first) / np.add.reduceat(weight, first)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Chance of every text to be a good one."""
        return _logistic(self.slope * self.good_shares(*line_features(texts)) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _climb(start: np.ndarray, slope_at, steps: int, rate: float) -> np.ndarray:
    """Follow a gradient upwards with Adam's step sizes."""
    x, mean, square = start.astype(float), 0.0, 0.0
    for t in range(1, steps + 1):
        g = slope_at(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def fit_field(features: np.ndarray, lengths: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 3) -> LineField:
    """Fit the field to texts marked good or not.

    Only texts are marked, so a bad text's lines all start out as bad; after each
    round, those that the field finds good are taken for good, but for the worst.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    features = features.astype(np.float64)
    bad = ~good[text]
    inner = np.setdiff1d(np.arange(1, len(text)), first)
    x = np.zeros(FEATURES + 4)
    for _ in range(rounds):
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (bad[inner - 1].astype(int), bad[inner].astype(int)), 1)

        def slope_at(x, bad=bad, pairs=pairs):
            chance, expected = LineField(x[:-4], x[-4:].reshape(2, 2)).bad_chances(features, counts)
            gain = np.append(features.T @ (bad - chance), (pairs - expected).ravel())
            return gain / len(text) - 1e-4 * x

        x = _climb(x, slope_at, 120, 0.1)
        field = LineField(x[:-4], x[-4:].reshape(2, 2))
        chance = field.bad_chances(features, counts)[0]
        worst = np.maximum.reduceat(chance, first)[text]
        bad = ~good[text] & ((chance > 0.5) | (chance == worst))
    share = field.good_shares(features, lengths, counts)
    side = lambda x: np.array([((good - _logistic(x[0] * share + x[1])) * v).mean() for v in (share, 1.0)]) - 1e-4 * x
    field.slope, field.offset = _climb(np.array([1.0, 0.0]), side, 1500, 0.1)
    return field


def train(
    docs: DataFrame, labels: DataFrame, id_: str = "doc_id", text: str = "text", label: str = "quality", most: int = 5000
) -> LineField:
    """Fit a field to at most ``most`` labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1, null ids and labels without a document are left
    out. Without any usable label every text scores one half.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(id_), (F.col(label) == 1).alias("good"))
    chosen = marked.where(F.col(id_).isNotNull()).orderBy(F.xxhash64(id_), id_).limit(most)
    rows = docs.select(id_, text).join(F.broadcast(chosen), id_)  # of ``most`` rows at most

    def start():
        def features(texts):
            found, lengths, counts = line_features(texts)
            ends = np.cumsum(counts)
            packed = np.packbits(found, axis=1)
            return [
                [packed[e - n : e].tobytes() for e, n in zip(ends, counts, strict=True)],
                [lengths[e - n : e] for e, n in zip(ends, counts, strict=True)],
            ]

        return features

    found = map_texts(rows, text, start, {"packed": "binary", "lengths": "array<bigint>"}, [id_, "good"]).collect()
    if not found:
        return LineField(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 0.0)
    found.sort(key=lambda r: r[id_])
    packed = np.frombuffer(b"".join(r["packed"] for r in found), np.uint8).reshape(-1, -(-FEATURES // 8))
    features = np.unpackbits(packed, axis=1, count=FEATURES)
    lengths = np.concatenate([r["lengths"] for r in found])
    return fit_field(features, lengths, np.array([len(r["lengths"]) for r in found]), np.array([r["good"] for r in found]))


def score_quality(
    docs: DataFrame, field: LineField, text: str = "text", score: str = "score", keep: list[str] | None = None
) -> DataFrame:
    """Append the chance of every document to be a good one, from 0 to 1.

    Null and empty texts count as one empty line and are scored like any other.
    """
    return map_texts(docs, text, lambda: lambda texts: [field.score(texts)], {score: "double"}, keep)
