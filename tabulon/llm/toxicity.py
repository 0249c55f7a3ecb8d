"""Toxicity scores learned from confirmed toxic texts and unlabelled text only.

Nobody labels enough clean text to represent a web corpus, so the classifier treats the corpus
itself as unlabelled: a mixture of toxic texts (a share known as the class prior) and clean ones.
The non-negative estimator takes the toxic share out of the unlabelled risk and never lets the
clean part of the risk fall below zero, which is where such a model would start to overfit.

A text is seen as the set of its words and word beginnings (letters only, A-Z lower-cased).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm import text_arrays as ta
from tabulon.llm.sampling import about, fold_is
from tabulon.llm.tables import empty_for_null

MAX_TOXIC, MAX_UNLABELLED = 5_000, 10_000
FEATURES = 256
THRESHOLD = 0.7
_BINS = 1 << 22
_BEGINNINGS = (4, 6)


def _features(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and the text of each: every word, and its first bytes if it is longer."""
    words = ta.letter_runs(texts)
    found, owners = [ta.span_hashes(texts, words, lower=True)], [words.text]
    for n in _BEGINNINGS:
        longer = words.end - words.start > n
        start, owner = words.start[longer], words.text[longer]
        found.append(ta.mix(ta.span_hashes(texts, ta.Spans(start, start + n, owner), lower=True) + np.uint64(n)))
        owners.append(owner)
    return (np.concatenate(found) % np.uint64(_BINS)).astype(np.int64), np.concatenate(owners)


@dataclass
class Model:
    """Weights of the chosen features; ``column_of`` gives a feature's place, or -1."""

    column_of: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: ta.Texts) -> np.ndarray:
        """Probability-like score of each text, 0 to 1."""
        features, owner = _features(texts)
        column = self.column_of[features]
        known = column >= 0
        seen = np.unique(owner[known] * len(self.weights) + column[known])
        total = np.bincount(seen // len(self.weights), self.weights[seen % len(self.weights)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _matrix(sets: list[np.ndarray], column_of: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(sets), width), dtype=np.float32)
    for i, features in enumerate(sets):
        column = column_of[features]
        out[i, column[column >= 0]] = 1
    return out


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.03, decay: float = 1e-4) -> Model:
    """Minimise ``prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))`` by gradient steps.

    ``toxic`` and ``unlabelled`` hold the distinct features of each text. Features are the
    ``FEATURES`` whose frequency in toxic texts stands out most from the unlabelled ones. With no
    toxic text, every score is the prior.
    """
    column_of = np.full(_BINS, -1, dtype=np.int32)
    start = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return Model(column_of, np.zeros(1, dtype=np.float32), start)
    in_toxic = np.bincount(np.concatenate(toxic), minlength=_BINS) / len(toxic)
    in_all = np.bincount(np.concatenate(unlabelled), minlength=_BINS) / len(unlabelled)
    standing_out = (in_toxic - in_all) / np.sqrt((in_toxic + in_all + 1 / len(toxic)) / len(toxic))
    chosen = np.argsort(-np.abs(standing_out), kind="stable")[:FEATURES]
    column_of[chosen] = np.arange(len(chosen))
    p, u = _matrix(toxic, column_of, len(chosen)), _matrix(unlabelled, column_of, len(chosen))
    w, b = np.zeros(len(chosen)), start
    moment, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    def chance(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32) + b, -30, 30)))

    for step in range(1, steps + 1):
        cp, cu = chance(p), chance(u)
        # Logistic loss: -log(chance) for toxic, -log(1 - chance) for clean.
        clean_risk = -np.log1p(-cu + 1e-9).mean() + prior * np.log1p(-cp + 1e-9).mean()
        from_toxic, from_clean = prior * (cp - 1) / len(cp), (-prior * cp / len(cp), cu / len(cu))
        if clean_risk >= 0:
            gp, gu = from_toxic + from_clean[0], from_clean[1]
        else:  # step back on the part that has gone below zero
            gp, gu = -from_clean[0], -from_clean[1]
        slope = np.append(gp @ p + gu @ u + decay * w, gp.sum() + gu.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return Model(column_of, w.astype(np.float32), float(b))


def _feature_sets(docs: DataFrame) -> list[np.ndarray]:
    """Distinct features of each text of a bounded sample."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in ta.pieces(batch.column(0)):
                features, owner = _features(texts)
                pairs = np.unique(owner * _BINS + features)
                cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * _BINS)
                sets = [part.astype("<i4").tobytes() for part in np.split(pairs % _BINS, cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], names=["features"])

    table = docs.select(empty_for_null(F.col("text")).alias("text")).mapInArrow(extract, "features binary").toArrow()
    return [np.frombuffer(x.as_buffer(), dtype="<i4") for x in table.column("features")]


def train(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1) -> Model:
    """Learn from at most about ``MAX_TOXIC`` toxic and ``MAX_UNLABELLED`` other texts.

    Reads ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` of ``labels``. Rows held out by
    ``fold_is`` are not learned from. The class prior is the toxic share of the labelled rows.
    """
    usable = docs.select("doc_id", "text").where(~fold_is(F.col("doc_id"), folds, held))
    known = labels.where(F.col("toxic").isNotNull() & ~fold_is(F.col("doc_id"), folds, held))
    n, toxic = known.agg(F.count("toxic"), F.sum("toxic")).first()
    prior = min(max((toxic or 0) / max(n, 1), 0.001), 0.5)
    chosen = about(known.where("toxic = 1").select("doc_id").distinct(), MAX_TOXIC, "doc_id")
    sample = usable.join(F.broadcast(chosen), "doc_id")  # about MAX_TOXIC ids
    return fit(_feature_sets(sample), _feature_sets(about(usable, MAX_UNLABELLED, "doc_id")), prior)


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    NULL counts as the empty text and gets the score of a text without known words. Repeated
    rows get equal scores. Only the text is an input of the score.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, folds, held))
    rows = docs.select("doc_id", fold_is(F.col("doc_id"), folds, held).alias("held_out"), empty_for_null(F.col("text")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in ta.pieces(batch.column(2)):
                kept = [batch.column(i).slice(first, end - first) for i in range(2)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(model.value.score(texts).astype(np.float64))], names=["doc_id", "held_out", "score"])

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {doc_id}, held_out boolean, score double").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
