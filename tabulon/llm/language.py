"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier over character n-grams predicts
each bit. A text gets the language whose codeword costs least, where a bit costs the logistic
loss of its classifier, weighted by how reliable that classifier was in training. A few wrong
bits then do not change the answer, and a text whose two best codewords cost nearly the same is
flagged as ambiguous.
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

PER_LANGUAGE = 1_000
UNKNOWN = "und"
AMBIGUOUS = 0.6
_BINS = 1 << 12
_PIECE = 1 << 19


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of +1/-1 bits per language, rows as far apart as possible.

    Up to six languages get every way to split them in two; more get the best of many random codes.
    """
    if languages <= 6:
        bits = max(2 ** (languages - 1) - 1, 1)
        return np.array([[1 if not k or not (b >> (k - 1)) & 1 else -1 for b in range(1, bits + 1)] for k in range(languages)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    tries = rng.choice([-1, 1], (200, languages, bits))
    agreement = np.matmul(tries, tries.transpose(0, 2, 1)) - 2 * bits * np.eye(languages, dtype=int)
    return tries[agreement.max(axis=(1, 2)).argmin()]


def _profiles(texts: ta.Texts) -> np.ndarray:
    """Square roots of each text's shares of hashed byte n-grams (2 and 3 bytes, lower case)."""
    data = texts.data.astype(np.int64)
    data += 32 * ((data >= ord("A")) & (data <= ord("Z")))
    data[ta.IS_SPACE[texts.data]] = 32
    out = np.zeros(len(texts) * _BINS)
    letters = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80) | (data == 32)
    for n in (2, 3):
        if len(data) < n:
            continue
        gram, usable = np.full(len(data) - n + 1, n, dtype=np.int64), np.ones(len(data) - n + 1, dtype=bool)
        for k in range(n):
            gram = gram * 257 + data[k : k + len(gram)]
            usable &= letters[k : k + len(gram)]
        at = np.flatnonzero(usable)
        owner = ta.text_of(at, texts)
        inside = at + n <= texts.starts[owner + 1]
        bins = (gram[at[inside]] * 2654435761 >> 15) % _BINS
        out += np.bincount(owner[inside] * _BINS + bins, minlength=len(out))
    out = out.reshape(len(texts), _BINS)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1)).astype(np.float32)


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def costs(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted loss of every codeword for every text."""
        outputs = profiles @ self.weights + self.bias
        return (np.logaddexp(0, -outputs[:, None, :] * self.code[None]) * self.trust).sum(axis=2)

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword, and its share of ``exp(-cost)`` over all codewords."""
        costs = self.costs(profiles)
        near = np.exp(costs.min(axis=1, keepdims=True) - costs)
        return costs.argmin(axis=1), 1 / near.sum(axis=1)


def fit(profiles: np.ndarray, language: np.ndarray, languages: list[str], steps: int = 300, rate: float = 0.5) -> Model:
    """Train all bit classifiers at once by logistic regression; every language counts equally."""
    code = codewords(len(languages))
    wanted = code[language].astype(np.float32)
    share = (1 / np.bincount(language, minlength=len(languages))[language] / len(languages)).astype(np.float32)[:, None]
    w, b = np.zeros((profiles.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    moment, square = np.zeros((len(w) + 1, len(b)), np.float32), np.zeros((len(w) + 1, len(b)), np.float32)
    for step in range(1, steps + 1):
        slope = -share * wanted / (1 + np.exp(np.clip(wanted * (profiles @ w + b), -30, 30)))
        slope = np.vstack([profiles.T @ slope + 1e-6 * w, slope.sum(axis=0)])
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    right = (share * (wanted * (profiles @ w + b) > 0)).sum(axis=0)
    trust = np.maximum(2 * right - 1, 0.01)
    return Model(languages, code, w, b, trust / trust.mean())


def train(docs: DataFrame, folds: int = 4, held: int = 2) -> Model | None:
    """Learn from about ``PER_LANGUAGE`` texts of each language; None if no text has a language.

    Reads ``doc_id``, ``text`` and ``lang``. Rows held out by ``fold_is`` are not learned from.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~fold_is(F.col("doc_id"), folds, held))
    languages = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    if not languages:
        return None

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in ta.pieces(batch.column(0), _PIECE):
                rows = [row.astype(np.float16).tobytes() for row in _profiles(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["profile"])

    profiles, owner = [], []
    for i, language in enumerate(languages):
        table = about(known.where(F.col("lang") == language), PER_LANGUAGE, "doc_id").select("text").mapInArrow(extract, "profile binary").toArrow()
        profiles += [np.frombuffer(x.as_buffer(), dtype=np.float16) for x in table.column("profile")]
        owner += [i] * len(table)
    if not profiles:
        return None
    return fit(np.stack(profiles).astype(np.float32), np.array(owner), languages)


def language_report(docs: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous`` for every row of ``docs``.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text when there was
    nothing to learn from. Only the text is an input of a prediction.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, folds, held))
    text = empty_for_null(F.col("text"))
    rows = docs.select("doc_id", fold_is(F.col("doc_id"), folds, held).alias("held_out"), text.rlike(r"\p{L}").alias("has_letter"), text.alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            for first, end, texts in ta.pieces(batch.column(3), _PIECE):
                letters = batch.column(2).slice(first, end - first).to_pylist()
                if known is None:
                    best, score = [0] * len(texts), [0.0] * len(texts)
                else:
                    best, score = (x.tolist() for x in known.predict(_profiles(texts)))
                names = [known.languages[k] if known and ok else UNKNOWN for k, ok in zip(best, letters)]
                sure = [s if ok else 0.0 for s, ok in zip(score, letters)]
                kept = [batch.column(i).slice(first, end - first) for i in range(2)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(sure, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {doc_id}, held_out boolean, lang_pred string, score double").withColumn("ambiguous", F.col("score") < AMBIGUOUS)
