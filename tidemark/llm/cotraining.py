"""Document quality by co-training two classifiers that see different things.

One classifier sees what the text consists of, the other what is known about the
document and how it is laid out.  Over several rounds each labels documents it is sure
of for the other to learn from.  Their scores are calibrated on labelled documents kept
aside, then combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.workers import release

#: Score from which documents are kept: losing a good one costs more than keeping a bad one.
KEEP_FROM = 0.2
CONTENT_SIZE = 256
PAGE_SIZE = 64
EXTRA_PAIRS = 100
_FACTS = 8
_kinds = np.array(
    [ord("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c) for c in map(chr, range(0x250))],
    dtype=np.uint32,
)


@dataclass(frozen=True)
class CoTraining:
    """How the classifiers learn.

    ``most_labelled`` bounds the labelled documents learnt from, ``exchanged`` the
    documents that a classifier labels for the other in a round; both are chosen evenly by
    a hash.  ``sure`` is the probability from which a classifier counts as sure.
    """

    rounds: int = 3
    most_labelled: int = 10_000
    exchanged: int = 1_000
    sure: float = 0.97
    ridge: float = 0.02


def _pairs(codes: np.ndarray, size: int) -> np.ndarray:
    """How often each hashed pair of neighbours occurs, as square roots of shares.

    Some extra pairs count in the total, so that a few characters say little.
    """
    mixed = (codes[:-1] * np.uint32(0x9E3779B1)) ^ (codes[1:] * np.uint32(0x85EBCA77))
    counts = np.bincount((mixed ^ (mixed >> np.uint32(15))) % size, minlength=size)
    return np.sqrt(counts / (len(codes) + EXTRA_PAIRS))


def content_features(text: str) -> np.ndarray:
    """Pairs of neighbouring characters, half of the features for the characters
    themselves and half for their kinds: small or capital letter, digit, or the sign."""
    codes = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), dtype=np.uint16).astype(np.uint32)
    kinds = np.where(codes < 0x250, _kinds[np.minimum(codes, 0x24F)], ord("a"))
    half = CONTENT_SIZE // 2
    return np.round(255 * np.concatenate([_pairs(codes, half), _pairs(kinds, half)])).astype(np.uint8)


def page_features(text: str, facts: list[str | None]) -> np.ndarray:
    """Length and layout of a text, and the hashed values of what is known about it."""
    size = max(1, len(text))
    lines = text.count("\n") + 1
    row = np.zeros(PAGE_SIZE, dtype=np.uint8)
    row[:4] = np.minimum(
        255,
        [10 * np.log2(size), 20 * np.log2(lines), 15 * np.log2(size / lines), 1000 * text.count(" ") / size],
    )
    for number, fact in enumerate(facts):
        row[_FACTS + zlib.crc32(f"{number}={fact}".encode()) % (PAGE_SIZE - _FACTS)] = 255
    return row


def _features(facts: int) -> Callable[..., Column]:
    @F.arrow_udf("struct<content: binary, page: binary>")
    def features(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        release()
        for texts, *known in batches:
            values = list(zip(*(column.to_pylist() for column in known))) if facts else [()] * len(texts)
            words = [text.as_py() or "" for text in texts]
            content = pa.array([content_features(text).tobytes() for text in words], pa.binary())
            page = pa.array([page_features(*pair).tobytes() for pair in zip(words, values)], pa.binary())
            yield pa.StructArray.from_arrays([content, page], ["content", "page"])

    return features


def _matrix(rows: pd.Series) -> np.ndarray:
    values = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1)
    return np.hstack([values / 255.0, np.ones((len(rows), 1))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def logistic(rows: np.ndarray, good: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a logistic regression with a penalty on their squares (Newton steps)."""
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        chance = _sigmoid(rows @ weights)
        slope = rows.T @ (good - chance) - ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


class QualityModel:
    """Both classifiers with their calibration: ``odds`` gives calibrated log-odds."""

    def __init__(self, weights: dict[str, np.ndarray], scales: dict[str, np.ndarray], prior: float) -> None:
        self.weights, self.scales, self.prior = weights, scales, prior

    def odds(self, view: str, rows: pd.Series) -> np.ndarray:
        slope, shift = self.scales[view]
        return slope * (_matrix(rows) @ self.weights[view]) + shift

    def score(self, content: pd.Series, page: pd.Series) -> np.ndarray:
        """Probability that documents are good, the views counting as independent."""
        if not self.weights:
            return np.full(len(content), self.prior)
        prior = np.log(self.prior / (1 - self.prior))
        return _sigmoid(self.odds("content", content) + self.odds("page", page) - prior)


def _sure(pool: DataFrame, view: str, weights: np.ndarray, plan: CoTraining, number: int) -> pd.DataFrame:
    """Documents that one classifier is sure of, with the label it gives them."""

    @F.arrow_udf("double")
    def chance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(_sigmoid(_matrix(batch.to_pylist()) @ weights) if len(batch) else [], pa.float64())

    scored = pool.withColumn("chance", chance(view))
    parts = [
        scored.where(condition).orderBy(F.xxhash64("doc_id", F.lit(number)), "doc_id").limit(plan.exchanged)
        for condition in (F.col("chance") >= plan.sure, F.col("chance") <= 1 - plan.sure)
    ]
    chosen = parts[0].union(parts[1]).toPandas()
    return chosen.assign(good=(chosen["chance"] > 0.5).astype(float))[["content", "page", "good"]]


def co_train(features: DataFrame, labels: DataFrame, plan: CoTraining) -> QualityModel:
    """Learn from ``features`` (``doc_id, content, page``) and ``labels`` (``doc_id, good``)."""
    labelled = features.join(labels.where("good is not null").dropDuplicates(["doc_id"]), "doc_id")
    own = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(plan.most_labelled).toPandas()
    good = own["good"].to_numpy(dtype=float)
    aside = np.arange(len(own)) % 4 == 0
    if min(good[aside].sum(), good[~aside].sum(), (1 - good[aside]).sum(), (1 - good[~aside]).sum()) < 1:
        return QualityModel({}, {}, float(good.mean()) if len(own) else 1.0)
    first = own.loc[~aside, ["content", "page", "good"]]
    known = {"content": first, "page": first}
    pool = features.join(labels.select("doc_id"), "doc_id", "left_anti")
    weights: dict[str, np.ndarray] = {}
    for number in range(plan.rounds + 1):
        for view, rows in known.items():
            weights[view] = logistic(_matrix(rows[view]), rows["good"].to_numpy(dtype=float), plan.ridge)
        if number < plan.rounds:
            for view, other in (("content", "page"), ("page", "content")):
                taught = _sure(pool, view, weights[view], plan, number)
                known[other] = pd.concat([known[other], taught], ignore_index=True)
    scales = {}
    for view in known:
        raw = _matrix(own.loc[aside, view]) @ weights[view]
        scales[view] = logistic(np.stack([raw, np.ones(len(raw))], axis=1), good[aside], 1e-2)
    return QualityModel(weights, scales, float(good[aside].mean()))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    facts: tuple[str, ...] = ("lang", "source"),
    plan: CoTraining = CoTraining(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document: ``doc_id, score``, the probability that it is good.

    ``labels`` has ``doc_id`` and ``good`` (1 or 0) for some documents; of several labels
    of a document any one counts.  ``facts`` names columns with what is known about
    the documents.  A null text counts as empty.  Without labels of both kinds every
    document gets the share of good labels, or 1 if there are no labels.
    """
    made = _features(len(facts))(F.col(text), *(F.col(fact).cast("string") for fact in facts))
    chosen = docs.select(F.col(doc_id).alias("doc_id"), made.alias("made")).select("doc_id", "made.*")
    features = saved(chosen, "features")
    model = docs.sparkSession.sparkContext.broadcast(co_train(features, labels, plan))

    @F.arrow_udf("double")
    def scores(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for content, page in batches:
            found = model.value.score(content.to_pylist(), page.to_pylist()) if len(content) else []
            yield pa.array(found, pa.float64())

    return features.select("doc_id", scores("content", "page").alias("score"))
