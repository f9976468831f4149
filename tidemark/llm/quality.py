"""A quality classifier learnt from trusted good texts and unlabelled web text, without bad examples.

The share of good texts among the unlabelled ones is estimated first. Training then minimises the
non-negative unbiased risk: the loss on bad texts is what the unlabelled texts lose when called bad,
less the part that good texts account for, and is kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import gram_hashes, mix, slices, text_bytes, word_hashes, words_of

#: Kinds of bytes whose share in the text is a feature.
BYTE_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=~^_\\/@+", b"!?", b".,;:'\"()-", b"\n")
FEATURES = len(BYTE_KINDS) + 7


def _distinct_share(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Share of different keys among the keys of each owner, 1 for owners without any."""
    single = np.unique(mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    total = np.bincount(owner, minlength=n)
    return np.where(total, np.bincount(owner[single], minlength=n) / np.maximum(total, 1), 1.0)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of style measures per text: kinds of bytes, word lengths, and how much repeats itself."""
    data, starts = text_bytes(column)
    n = len(starts) - 1
    first, last, bounds = words_of(data, starts)
    words, per_text = word_hashes(data, first, last), np.diff(bounds)
    owner = np.repeat(np.arange(n), per_text)
    size = np.maximum(np.diff(starts), 1)
    out = []
    for kind in [np.frombuffer(k, np.uint8) for k in BYTE_KINDS] + [np.arange(128, 256)]:
        table = np.zeros(256, np.int32)
        table[kind] = 1
        out.append(np.diff(np.append(0, np.cumsum(table[data], dtype=np.int64))[starts]) / size)
    pairs, inside = gram_hashes(words, 2), owner[1:] == owner[:-1]
    same = (words[1:] == words[:-1]) & inside
    count = np.maximum(per_text, 1)
    out += [
        np.log1p(per_text),
        np.bincount(owner, last - first, n) / count,
        np.sqrt(np.bincount(owner, (last - first).astype(float) ** 2, n) / count),
        _distinct_share(words, owner, n) * np.log1p(per_text),
        _distinct_share(pairs[inside], owner[1:][inside], n),
        np.bincount(owner[1:][same], minlength=n) / count,
    ]
    return np.stack(out, 1)


def features(text: Column) -> Column:
    """:func:`text_features` as an array column; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [text_features(b.column(0)) for b in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0)]
            rows = np.concatenate([np.zeros((0, FEATURES)), *parts])
            yield pa.ListArray.from_arrays(np.arange(0, rows.size + 1, FEATURES, dtype=np.int32), pa.array(rows.ravel()))

    return measure(text)


@dataclass
class QualityModel:
    """A sum of one weight per feature and range of its values; ``prior`` is the estimated share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        return _sigmoid(_places(rows, self.edges) @ self.weights).astype(float)


#: The model that has learnt nothing: every text scores 0.5.
UNTAUGHT = QualityModel(np.zeros((FEATURES, 2)), np.zeros(FEATURES * 3 + 1), 0.5)


def _places(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each feature, which of its ranges holds the value, as zeros and ones; last a constant one."""
    ranges = edges.shape[1] + 1
    out = np.zeros((len(rows), edges.shape[0] * ranges + 1), np.float32)
    out[:, -1] = 1
    for k, cuts in enumerate(edges):
        out[np.arange(len(rows)), k * ranges + np.searchsorted(cuts, rows[:, k], "right")] = 1
    return out


#: Standard errors by which the estimated loss on bad texts may fall below zero.
NOISE = 1.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(step, width: int, rounds: int = 400, rate: float = 0.2) -> np.ndarray:
    """Adam over the gradient that ``step`` returns."""
    w, m, v = (np.zeros(width, np.float32) for _ in range(3))
    for t in range(1, rounds + 1):
        g = step(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
    return w


def good_share(p: np.ndarray, u: np.ndarray, decay: float) -> float:
    """Estimated share of good texts among the unlabelled rows ``u``, given good rows ``p``.

    Where a plain classifier is surest, unlabelled texts are as good as only good ones, so there the
    two rates differ by the share. The classifier judges only rows that it wasn't fitted on.
    """
    levels, good, all_rows = np.linspace(0.1, 0.95, 50), [], []
    for half in (0, 1):
        a, b = p[half::2], u[half::2]
        w = _descend(lambda w: b.T @ _sigmoid(b @ w) / len(b) - a.T @ _sigmoid(-(a @ w)) / len(a) + decay * w, p.shape[1])
        a, b = p[1 - half :: 2] @ w, u[1 - half :: 2] @ w
        cuts = np.quantile(a, 1 - levels)
        good.append([(a >= t).mean() for t in cuts])
        all_rows.append([(b >= t).mean() for t in cuts])
    good, all_rows = np.mean(good, 0), np.mean(all_rows, 0)
    slack = len(p) ** -0.5 + len(u) ** -0.5
    best = np.argmin((all_rows + slack) / good)
    return float(np.clip(all_rows[best] / good[best], 0.01, 0.99))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Learn from feature rows of good texts and of unlabelled ones; few rows give a coarser model."""
    ranges = int(np.clip(len(unlabelled) ** 0.5 / 8, 3, 12))
    decay = 1e-3 + 2 / len(unlabelled)
    edges = np.quantile(unlabelled, np.linspace(0, 1, ranges + 1)[1:-1], axis=0).T
    p, u = _places(good, edges), _places(unlabelled, edges)
    prior = good_share(p, u, decay) if len(good) > 1 else 0.5
    noise = NOISE * (len(p) ** -0.5 + len(u) ** -0.5)

    def step(w: np.ndarray) -> np.ndarray:
        on_good, on_all = p @ w, u @ w
        bad_loss = np.logaddexp(0, on_all).mean() - prior * np.logaddexp(0, on_good).mean()
        bad = u.T @ _sigmoid(on_all) / len(u) - prior * (p.T @ _sigmoid(on_good)) / len(p)
        return (-bad if bad_loss < -noise else bad - prior * (p.T @ _sigmoid(-on_good)) / len(p)) + decay * w

    return QualityModel(edges, _descend(step, p.shape[1]), prior)


def train_quality(docs: DataFrame, good: DataFrame, sample: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on about ``sample`` trusted good texts, whose ids ``good`` lists, and as many of all documents.

    Each kind is drawn at a rate of its own by a hash of the id, so trusted texts stay however many
    documents there are. The bound holds for the training rows alone. Without any trusted text or
    document nothing can be learnt, and every score is 0.5.
    """
    place = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1 << 40))
    below = lambda rows: F.lit(int(min(1.0, sample / max(1, rows)) * (1 << 40)))
    marks = good.select(F.col(id_col).alias("id")).distinct()
    trusted = marks.where(place < below(marks.count())).withColumn("good", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(trusted), "id", "left").withColumn("drawn", place < below(docs.count())).where("good OR drawn")
    found = chosen.select(features(F.col("text")).alias("x"), F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("drawn", F.lit(False)).alias("drawn")).toPandas()
    if not found["good"].any() or not found["drawn"].any():
        return UNTAUGHT
    x = np.stack(found["x"].to_numpy())
    return fit_quality(x[found["good"].to_numpy(bool)], x[found["drawn"].to_numpy(bool)])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each whole text, 0 to 1; higher means that a good text is likelier. Null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.score(text_features(b.column(0))) for b in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), 0)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score(text)
