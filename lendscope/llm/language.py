"""Identify languages by averaged embeddings of hashed subwords.

Letter groups of two to four bytes, word ends included, are hashed to rows of an
embedding table. A text is the mean of its rows, and a linear softmax over that
mean gives a probability for each language. Table and softmax are trained
together by stochastic gradient descent on a bounded sample. A part of the sample
is set aside to calibrate the probabilities and the score below which a
prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import map_text

BUCKETS, DIMENSIONS = 4096, 16
SUBWORD_BYTES = (2, 3, 4)
#: Documents to learn from for each language; they are drawn by hash.
SAMPLE_PER_LANGUAGE = 1000
EPOCHS, BATCH, RATE, SEED = 12, 32, 0.05, 7
#: Accepted predictions should be right this often.
PRECISION = 0.99
UNKNOWN = "und"
#: Lower-cases A-Z; ASCII bytes that are no letters become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
MULTIPLIER = np.uint32(2654435761)
#: Bytes hashed at once, which bounds the memory for very long texts.
BLOCK = 1 << 20


def subword_counts(text: bytes | None) -> np.ndarray:
    """How often each bucket occurs among the subwords of a whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(b" " + b" ".join((text or b"").translate(LETTERS).split()) + b" ", np.uint8)
    for start in range(0, len(data), BLOCK):
        block = data[start:start + BLOCK + SUBWORD_BYTES[-1] - 1].astype(np.uint32)
        code = block
        for n in range(2, SUBWORD_BYTES[-1] + 1):
            code = code[:-1] << np.uint32(8) | block[n - 1:]
            if n in SUBWORD_BYTES:
                counts += np.bincount((code[:BLOCK] * MULTIPLIER + np.uint32(n)) * MULTIPLIER >> np.uint32(20), minlength=BUCKETS)
    return counts


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode()))


@dataclass
class LanguageModel:
    """``table`` holds each bucket's share in the logits, embeddings times softmax weights."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """For each row of subword counts, the probability of each language."""
        means = counts @ self.table / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        return softmax(self.sharpness * (means + self.bias))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(counts: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train on subword counts, one row per text, then calibrate on every fifth row."""
    rng = np.random.default_rng(SEED)
    aside = np.arange(len(labels)) % 5 == 4
    rows = np.flatnonzero(~aside)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    parameters = [embeddings, weights, bias]
    squares = [np.full_like(p, 1e-8) for p in parameters]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // BATCH)):
            x = counts[batch].astype(np.float32)
            x /= np.maximum(x.sum(axis=1, keepdims=True), 1)
            mean = x @ embeddings
            error = softmax(mean @ weights + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            for p, square, gradient in zip(parameters, squares, (
                    x.T @ (error @ weights.T), mean.T @ error, error.sum(axis=0))):
                square += gradient ** 2
                p -= RATE * gradient / np.sqrt(square)
    model = LanguageModel(languages, embeddings @ weights, bias)
    return calibrate(model, counts[aside], labels[aside]) if aside.any() else model


def calibrate(model: LanguageModel, counts: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Choose the sharpness of likeliest labels, and the lowest score from which
    on PRECISION of the predictions are right."""
    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return -np.log(model.probabilities(counts)[np.arange(len(labels)), labels] + 1e-9).mean()

    model.sharpness = min(2.0 ** np.arange(-3, 4), key=loss)
    found = model.probabilities(counts)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum((found.argmax(axis=1) == labels)[order]) / np.arange(1, len(labels) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    model.least_score = float(found.max(axis=1)[order][enough[-1]]) if len(enough) and enough[-1] < len(labels) - 1 else 0.0
    return model


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on (text, lang): up to about SAMPLE_PER_LANGUAGE whole texts of each language.

    Rows without text or language teach nothing; None if there are no others.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    drawn = F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) / float(1 << 30)
    chances = labelled.sparkSession.createDataFrame(
        [(k, SAMPLE_PER_LANGUAGE / n) for k, n in sizes.items()], "lang string, chance double")
    sample = known.join(F.broadcast(chances), "lang").where(drawn < F.col("chance")).withColumn("drawn", drawn)

    def sparse(text: bytes | None) -> tuple[bytes, bytes]:
        counts = subword_counts(text)
        at = np.flatnonzero(counts)
        return at.astype(np.uint16).tobytes(), counts[at].astype(np.int32).tobytes()

    rows = (map_text(sample.select("lang", "drawn", "text"), sparse, "at binary, n binary")
            .orderBy("drawn", "lang").limit(2 * SAMPLE_PER_LANGUAGE * len(languages)).collect())
    counts = np.zeros((len(rows), BUCKETS), np.int32)
    for i, r in enumerate(rows):
        counts[i, np.frombuffer(r["at"], np.uint16)] = np.frombuffer(r["n"], np.int32)
    return fit(counts, np.array([languages.index(r.lang) for r in rows], int), languages) if rows else None


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (its calibrated probability) and
    ``lang_accepted`` to each document, learning from ``labelled`` (text, lang).

    A null text, or one without any letter, is ``und`` with score 0, and so is
    every text if there is nothing to learn from. The text itself is dropped;
    columns named like an added one are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(labelled))

    def predict(text: bytes | None) -> tuple[str, float, bool]:
        model = sent.value
        if model is None or not has_letter(text):
            return UNKNOWN, 0.0, False
        found = model.probabilities(subword_counts(text))
        best = int(found.argmax())
        return model.languages[best], float(found[best]), bool(found[best] >= model.least_score)

    return map_text(docs.drop("lang_pred", "lang_score", "lang_accepted"), predict,
                    "lang_pred string, lang_score double, lang_accepted boolean")
