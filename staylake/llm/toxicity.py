"""Toxicity classifier: character n-grams scaled by naive Bayes log-count
ratios, weighted by a logistic regression.

A text's features are the 3- to 5-character pieces of its distinct words,
with word edges marked.  Each piece counts as strongly as naive Bayes finds it
to separate toxic from clean text, and the regression weighs these values.
The features add up word by word, so each distinct word is scored once per
worker, and the whole text is read whatever its length.

Training takes a sample of labelled texts, at most about
:data:`SAMPLE_PER_CLASS` of each class, spread evenly over all of them.

Defined results for odd input: empty and null texts get the score of a text
without evidence.  Null labels and labels of unknown documents are ignored.
Without any labels, every text scores below one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts of each class that the classifier is fitted on.
SAMPLE_PER_CLASS = 2_500
PIECE_LENGTHS = (3, 4, 5)
FEATURES = 1 << 18
# Pieces in fewer training texts than this carry no evidence.
RARE = 4
STEPS = 60
CACHED_WORDS = 500_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character pieces of ``words``: word numbers and features."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    line = "".join([f"\x02{w}\x03" for w in words])
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, features = [], []
    for n in PIECE_LENGTHS:
        size = len(codes) - n + 1
        if size <= 0:
            continue
        inside = np.flatnonzero(owner[:size] == owner[n - 1 :])
        hashed = np.full(len(inside), n, np.uint64)
        for i in range(n):
            hashed = (hashed ^ codes[inside + i]) * _FACTOR
            hashed ^= hashed >> np.uint64(29)
        owners.append(owner[inside])
        features.append((hashed % np.uint64(FEATURES)).astype(np.int64))
    return (np.concatenate(owners), np.concatenate(features)) if owners else (np.zeros(0, np.int64),) * 2


def text_words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def fit(texts: list[str | None], toxic: np.ndarray, odds: float) -> tuple[np.ndarray, float]:
    """Feature values and intercept.  ``odds`` are those of toxic to clean
    among all labels, which the sample need not share."""
    vocabulary: dict[str, int] = {}
    rows = [[vocabulary.setdefault(w, len(vocabulary)) for w in sorted(text_words(t))] for t in texts]
    sizes = np.array([len(r) for r in rows])
    n_words, truth = len(vocabulary), toxic.astype(float)
    if not n_words or truth.min() == truth.max():
        return np.zeros(FEATURES, np.float32), math.log(odds)
    word_of = np.fromiter((w for r in rows for w in r), np.int64, int(sizes.sum()))
    text_of = np.repeat(np.arange(len(rows)), sizes)
    owner, feature = pieces(list(vocabulary))
    scale = np.sqrt(np.maximum(sizes, 1))

    def totals(per_text: np.ndarray) -> np.ndarray:
        """Sum of a value per text over the features of its words."""
        per_word = np.bincount(word_of, per_text[text_of], minlength=n_words)
        return np.bincount(feature, per_word[owner], minlength=FEATURES)

    in_toxic, in_clean = totals(truth), totals(1 - truth)
    ratio = np.log((in_toxic + 1) / (in_toxic.sum() + FEATURES)) - np.log((in_clean + 1) / (in_clean.sum() + FEATURES))
    ratio[in_toxic + in_clean < RARE] = 0

    # Logistic regression on the scaled counts, by Adam steps on all texts.
    weights = np.zeros(FEATURES + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        per_word = np.bincount(owner, (weights[:-1] * ratio)[feature], minlength=n_words)
        margin = np.bincount(text_of, per_word[word_of], minlength=len(rows)) / scale + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - truth) / len(rows)
        slope = np.append(totals(error / scale) * ratio + 1e-4 * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    shift = math.log(odds) - math.log(truth.mean() / (1 - truth.mean()))
    return (weights[:-1] * ratio).astype(np.float32), float(weights[-1] + min(0.0, shift))


class ToxicityModel:
    def __init__(self, values: np.ndarray, intercept: float):
        self.values, self.intercept = values, intercept
        self.known: dict[str, float] = {}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each text being toxic."""
        found = [text_words(t) for t in texts]
        known = self.known
        new = list({w for words in found for w in words if w not in known})
        owner, feature = pieces(new)
        fresh = dict(zip(new, np.bincount(owner, self.values[feature], minlength=len(new)).tolist()))
        if len(known) < CACHED_WORDS:
            known.update(fresh)
            fresh = {}
        get = known.get if not fresh else lambda w: known[w] if w in known else fresh[w]
        margins = np.array([math.fsum(map(get, words)) / math.sqrt(len(words) or 1) for words in found])
        return 1 / (1 + np.exp(-np.clip(margins + self.intercept, -500, 500)))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the texts that ``labels`` (``doc_id``, ``toxic``) mark."""
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").alias("marked"), "toxic")
    counts = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    odds = (counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 1.5)
    # An even share of each class, chosen by the id's hash.
    place = F.pmod(F.xxhash64("marked"), F.lit(1_000_000))
    shares = {label: int(1_000_000 * min(1, SAMPLE_PER_CLASS / n)) for label, n in counts.items()}
    chosen = marked.where(
        ((F.col("toxic") == 1) & (place < shares.get(1, 0))) | ((F.col("toxic") == 0) & (place < shares.get(0, 0)))
    )
    # At most about twice SAMPLE_PER_CLASS ids, so every task can hold them.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("marked")).drop("marked")

    def fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["doc_id", "toxic"], kind="stable")
            values, intercept = fit(rows["text"].tolist(), rows["toxic"].to_numpy(), odds)
            yield pd.DataFrame({"weights": [values.tobytes()], "intercept": [intercept]})

    fitted = sample.repartition(1).mapInPandas(fit_sample, "weights binary, intercept double").first()
    if fitted is None:
        return ToxicityModel(np.zeros(FEATURES, np.float32), math.log(odds))
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["intercept"])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    shared = documents.sparkSession.sparkContext.broadcast((model.values, model.intercept))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            scores = pa.array(own.scores(batch.column(1).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, that score below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast((model.values, model.intercept))
    text = documents.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array(own.scores(batch.column(text).to_pylist()) < threshold, pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)
