"""Quality classifier learnt from trusted good texts and unlabelled web text.

No text is ever marked bad. The classifier minimises the non-negative unbiased
risk: with the share ``prior`` of good texts in the web, the loss of calling
web text bad, less ``prior`` times that loss on good texts, estimates the loss
on bad texts alone. Where the estimate turns negative the model has begun to
learn the sample by heart, and the step goes back instead.

The prior itself is estimated from the scores of a first model that only tells
trusted from web texts: among the texts that look best to it, nearly all web
texts are good, so there the ratio of both shares is the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from skuflow.llm.words import encoded, groups_by_size, word_hashes

#: At most about so many trusted and so many web texts are used to fit.
SAMPLE_ROWS = 20_000
#: Texts are good from this score on.
GOOD_SCORE = 0.7
BLOCK_BYTES = 1 << 21

LETTER, UPPER, DIGIT, STOP, SYMBOL, SPACE, LINE, WIDE = range(8)
BYTE_CLASS = np.full(256, SPACE)
BYTE_CLASS[0x21:0x7F] = SYMBOL
BYTE_CLASS[ord("0") : ord("9") + 1] = DIGIT
BYTE_CLASS[ord("A") : ord("Z") + 1] = UPPER
BYTE_CLASS[ord("a") : ord("z") + 1] = LETTER
BYTE_CLASS[[ord(c) for c in ".,;:'\"-?()"]] = STOP
BYTE_CLASS[ord("\n")] = LINE
BYTE_CLASS[0x80:] = WIDE


def _distinct_share(doc: np.ndarray, value: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of distinct values and the share of the commonest."""
    n = np.bincount(doc, minlength=docs)
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])][: len(doc)])
    runs = np.diff(np.r_[first, len(doc)])
    top = np.zeros(docs)
    np.maximum.at(top, doc[first], runs)
    some = np.maximum(n, 1)
    return np.bincount(doc[first], minlength=docs) / some, top / some


def text_features(texts: pd.Series) -> np.ndarray:
    """One row per text: what its bytes are, how its words look, how much repeats."""
    data = encoded(texts)
    return np.concatenate(
        [_features(data[part]) for part in groups_by_size([len(d) for d in data], BLOCK_BYTES)]
        or [np.zeros((0, 15))]
    )


def _features(data: list[bytes]) -> np.ndarray:
    docs = len(data)
    sizes = np.array([len(d) for d in data]) + 1
    joined = b" ".join(data) + b" "
    first = np.cumsum(sizes) - sizes
    kinds = BYTE_CLASS[np.frombuffer(joined, np.uint8)]
    doc_of_byte = np.repeat(np.arange(docs), sizes)
    kind_shares = np.bincount(doc_of_byte * 8 + kinds, minlength=8 * docs).reshape(docs, 8)
    hashes, starts, ends = word_hashes(joined)
    doc = np.searchsorted(first, starts, "right") - 1
    words = np.bincount(doc, minlength=docs)
    some = np.maximum(words, 1)
    plain = np.concatenate(([0], np.cumsum(np.isin(kinds, (LETTER, UPPER, DIGIT, WIDE)))))
    odd = np.concatenate(([0], np.cumsum(kinds == SYMBOL)))
    unworded = np.bincount(doc, plain[ends] == plain[starts], docs) / some
    marked = np.bincount(doc, odd[ends] - odd[starts] >= 2, docs) / some
    word_distinct, word_top = _distinct_share(doc, hashes, docs)
    same = doc[2:] == doc[:-2]
    triples = (hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(5) + hashes[2:]
    triple_distinct, _ = _distinct_share(doc[2:][same], triples[same], docs)
    triple_distinct[words < 3] = word_distinct[words < 3]
    return np.column_stack(
        [
            kind_shares / sizes[:, None],
            np.log1p(words),
            np.minimum((ends - starts).sum() and np.bincount(doc, ends - starts, docs) / some, 30),
            unworded,
            marked,
            word_distinct,
            word_top,
            triple_distinct,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _minimise(gradient, size: int, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    """Adam with a falling step width, from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def estimate_prior(trusted: np.ndarray, web: np.ndarray, penalty: float = 1e-3) -> float:
    """Share of good texts in the web, from standardised features of both samples.

    A first model tells both samples apart on one half of each; on the other
    half, the least upper bound of (share of web texts above a score) / (share
    of trusted texts above it) over all scores is taken.
    """

    def gradient(w):
        a, b = _sigmoid(trusted[::2] @ w) - 1, _sigmoid(web[::2] @ w)
        return a @ trusted[::2] / len(a) + b @ web[::2] / len(b) + penalty * w

    w = _minimise(gradient, trusted.shape[1], steps=500)
    good, mixed = np.sort(trusted[1::2] @ w), np.sort(web[1::2] @ w)
    if not len(good) or not len(mixed):
        return 0.5
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good, "left") / len(mixed)
    doubt = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((above_mixed + doubt) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def fit(trusted: np.ndarray, web: np.ndarray, prior: float | None = None, penalty: float = 1e-3) -> QualityModel:
    """Fit on the features of trusted and of unlabelled texts.

    Without a trusted text, nothing is known and every text scores one half.
    """
    both = np.concatenate([trusted, web])
    size = both.shape[1]
    if not len(trusted) or not len(web):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size + 1), prior or 0.5)
    mean, scale = web.mean(0), np.maximum(web.std(0), 1e-6)
    p = np.column_stack([(trusted - mean) / scale, np.ones(len(trusted))])
    u = np.column_stack([(web - mean) / scale, np.ones(len(web))])
    prior = prior or estimate_prior(p, u)

    def gradient(w):
        fp, fu = _sigmoid(p @ w), _sigmoid(u @ w)
        good = prior * ((fp - 1) @ p) / len(p)
        bad = fu @ u / len(u) - prior * (fp @ p) / len(p)
        bad_risk = -np.log(1 - fu + 1e-12).mean() + prior * np.log(1 - fp + 1e-12).mean()
        return (good + bad if bad_risk >= 0 else -bad) + penalty * np.r_[w[:-1], 0]

    return QualityModel(mean, scale, _minimise(gradient, size + 1), prior)


def _sampled_features(texts: DataFrame, rows: int) -> np.ndarray:
    """Features of about ``rows`` texts, chosen by a hash so that any run takes the same.

    The hash covers ``doc_id`` too: copies of a text are chosen one by one, in
    proportion to their number. Only rows equal in both columns go together.
    """
    total = texts.count()
    if total > rows:
        place = F.pmod(F.xxhash64("doc_id", "text", F.lit(7)), F.lit(1 << 20))
        texts = texts.where(place < int(rows / total * (1 << 20)))
    features = F.pandas_udf(lambda t: pd.Series(list(text_features(t))), ArrayType(DoubleType()))
    found = texts.select(features("text").alias("f")).toPandas()["f"]
    return np.array(found.tolist()).reshape(-1, 15)


def train_quality_model(
    trusted: DataFrame, web: DataFrame, prior: float | None = None, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Learn from two tables with the columns ``doc_id`` and ``text``; missing texts count as empty.

    Only features of at most about ``sample_rows`` texts of each table reach
    Spark's driver. ``prior`` skips the estimate of the share of good texts.
    """
    return fit(_sampled_features(trusted, sample_rows), _sampled_features(web, sample_rows), prior)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of each whole text, 0 to 1, higher for better; null and empty texts score as a text without words."""
    return F.pandas_udf(lambda t: pd.Series(model.score(text_features(t))), DoubleType())(text)
