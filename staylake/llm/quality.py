"""Text quality from weak labels.

Several rough rules vote on every text: good, bad or no opinion.  Expectation-
maximisation over the counts of all vote patterns estimates how accurate each
rule is, without any true labels, and turns a pattern into a probability of
good text.  These probabilities train a linear scorer on hashed byte pieces,
which then scores every text, also where no rule has an opinion.

Defined results for odd input: null and empty texts get the votes and the
score of a text without content.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, BAD, SILENT = 1, 0, -1
FEATURES = 4096
# Texts that the linear scorer is fitted on.
SAMPLE_TEXTS = 4_000

_letters = bytes(b for b in range(256) if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
_marks = b"#$%&*|<>{}[]=\\^~_"


def votes(text: str | None) -> tuple[int, ...]:
    """What each rule says about ``text``."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = len(words), max(1, len(raw))
    letters = size - len(raw.translate(None, _letters))
    marks = len(raw) - len(raw.translate(None, _marks))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    distinct = len(set(words)) / max(1, n)
    ends = sum(line.rstrip()[-1:] in (b".", b"!", b"?", b'"') for line in lines) / max(1, len(lines))

    def rule(good: bool, bad: bool) -> int:
        return GOOD if good else BAD if bad else SILENT

    return (
        rule(letters > 0.75 * size, letters < 0.6 * size),
        rule(marks < 0.002 * size, marks > 0.02 * size),
        rule(n >= 50, n < 8),
        rule(3 * n < letters < 9 * n, letters > 14 * n or letters < 2 * n),
        rule(distinct > 0.35 and n > 20, n > 20 and distinct < 0.15),
        rule(len(lines) > 1 and len(set(lines)) == len(lines), len(lines) > 1 and len(set(lines)) < 0.7 * len(lines)),
        rule(ends > 0.6, ends < 0.2),
    )


def rule_accuracies(patterns: list[tuple[int, ...]], counts: list[int], rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of good texts, and for each rule the chances of each vote
    (bad, good, silent) given a bad and a good text."""
    seen, weight = np.array(patterns), np.array(counts, float)
    one_hot = np.stack([seen == BAD, seen == GOOD, seen == SILENT], axis=2).astype(float)
    # Start from the majority of the votes.
    lean = (seen == GOOD).sum(axis=1) - 2.0 * (seen == BAD).sum(axis=1)
    good = 1 / (1 + np.exp(-lean))
    for _ in range(rounds):
        share = float((weight * good).sum() / weight.sum())
        chances = np.stack([np.einsum("p,prv->rv", weight * side, one_hot) + 0.1 for side in (1 - good, good)])
        chances /= chances.sum(axis=2, keepdims=True)
        good = posterior(one_hot, share, chances)
    return share, chances


def posterior(one_hot: np.ndarray, share: float, chances: np.ndarray) -> np.ndarray:
    bad, good = (np.einsum("prv,rv->p", one_hot, np.log(side)) for side in chances)
    odds = np.log(max(share, 1e-9)) - np.log(max(1 - share, 1e-9)) + good - bad
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def text_features(text: str | None) -> np.ndarray:
    """Hashed 1- to 3-byte pieces, by share of the text."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(257) + codes[1:]
    triples = pairs[:-1] * np.uint32(263) + codes[2:] if len(codes) > 2 else codes[:0]
    pieces = np.concatenate([codes, pairs * np.uint32(2_654_435_761) >> np.uint32(7), triples * np.uint32(2_246_822_519) >> np.uint32(9)])
    return np.sqrt(np.bincount(pieces % FEATURES, minlength=FEATURES) / max(1, len(codes))).astype(np.float32)


def fit_scorer(texts: list[str | None], good: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression towards the probabilities ``good``."""
    x = np.stack([text_features(t) for t in texts])
    middle = x.mean(axis=0)
    x -= middle
    weights, mean, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))) - good) / len(good)
        slope = np.append(error @ x + 1e-5 * weights[:-1], error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1] - middle @ weights[:-1])


def quality_scores(documents: DataFrame) -> DataFrame:
    """Per document: ``weak_label`` (probability of good text by the rules),
    ``score`` of the linear scorer, and ``good`` (score of at least 0.5)."""

    @F.pandas_udf("array<int>")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([list(votes(t)) for t in texts])

    patterns = documents.select(voted("text").alias("votes")).groupBy("votes").count().collect()
    seen, counts = [tuple(r["votes"]) for r in patterns], [r["count"] for r in patterns]
    share, chances = rule_accuracies(seen, counts) if seen else (0.5, np.full((2, 7, 3), 1 / 3))

    def weak_labels(found: list[tuple[int, ...]]) -> np.ndarray:
        v = np.array(found).reshape(len(found), -1)
        return posterior(np.stack([v == BAD, v == GOOD, v == SILENT], axis=2).astype(float), share, chances)

    place = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000))
    sample = documents.where(place < int(1_000_000 * min(1, SAMPLE_TEXTS / max(1, sum(counts))))).select("text")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = sorted((t or "" for batch in batches for t in batch["text"]))
        if texts:
            weights, shift = fit_scorer(texts, weak_labels([votes(t) for t in texts]))
            yield pd.DataFrame({"weights": [weights.tobytes()], "shift": [shift]})

    fitted = sample.repartition(1).mapInPandas(fit, "weights binary, shift double").first()
    weights, shift = (np.frombuffer(fitted["weights"]), fitted["shift"]) if fitted else (np.zeros(FEATURES), 0.0)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            margins = np.array([text_features(t) @ weights for t in texts]) + shift
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(weak_labels([votes(t) for t in texts])), pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))],
                names=["doc_id", "weak_label", "score"],
            )

    scores = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, weak_label double, score double")
    return scores.withColumn("good", F.col("score") >= 0.5)
