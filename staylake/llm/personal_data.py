"""Personal data in texts: exact patterns, extended by a skip-chain
conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The random field then labels the other tokens with a digit or an at-sign.
Neighbouring tokens share a potential, and so do distant tokens with the same
letters and digits, so a number found once is also found where it is written
differently.  Loopy message passing settles all labels of a document
together.  What the patterns found always stays.

The field is trained on the patterns' own findings in a bounded sample of
texts (:data:`TRAINING_TEXTS`).

Defined results for odd input: null and empty texts hold nothing.  Repeated
rows are read one by one.  Without any candidate tokens to learn from, only
the patterns count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 4_000
# A token outside the patterns' findings needs this probability.
CERTAIN = 0.9
ROUNDS = 12

_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_local_end = re.compile(r"[^A-Za-z0-9._%+-]")
# Starting inside a run of digits can find nothing that its start did not.
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_card = re.compile(r"[0-9](?:[ -]?[0-9])+")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_digits = re.compile(r"[0-9]")
_token = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_core = re.compile(r"[\W_]+")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their at-signs in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _local_end.match(text, start - 1):
            start -= 1
        domain = _domain.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """What the patterns find, sorted by start, then kind."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if _digits.search(text):
        found += [(m.start(), 1, m.end()) for m in _ip.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _card.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _phone.finditer(text) if 9 <= len(_digits.findall(m[0])) <= 15]
    return sorted(found)


N_FEATURES = 24


def features(token: str) -> list[int]:
    """Numbers of the token's shape features."""
    digits = len(_digits.findall(token))
    return [
        0,
        1 + min(7, digits if digits < 4 else 2 + digits // 2),
        9 + min(3, token.count(".")),
        13 + min(3, token.count("-")),
        17 if "@" in token else 18,
        19 if token[0] == "+" else 20,
        21 if "(" in token else 22,
        23 if any(c.isalpha() for c in token) else 0,
    ]


class Graph:
    """Candidate tokens of one or more texts, with chain and skip edges."""

    def __init__(self) -> None:
        self.places: list[tuple[int, int, int]] = []  # text, start, end
        self.shapes: list[list[int]] = []
        self.labels: list[int] = []  # 0: nothing, otherwise kind + 1
        self.edges: list[tuple[int, int, int]] = []  # token, token, 0 chain or 1 skip

    def add(self, number: int, text: str, base: list[Span]) -> None:
        last_seen: dict[str, int] = {}
        spans = iter(base)
        span = next(spans, None)
        for m in _token.finditer(text):
            node = len(self.places)
            while span and span[2] <= m.start():
                span = next(spans, None)
            self.labels.append(span[1] + 1 if span and span[0] < m.end() else 0)
            if node and self.places[-1][0] == number and m.start() - self.places[-1][2] <= 1:
                self.edges.append((node - 1, node, 0))
            core = _core.sub("", m[0]).lower()
            if len(core) >= 4:
                if core in last_seen:
                    self.edges.append((last_seen[core], node, 1))
                last_seen[core] = node
            self.places.append((number, m.start(), m.end()))
            self.shapes.append(features(m[0]))


class SkipChainField:
    """Potentials of the labels: per shape feature, and per pair of labels on
    chain and skip edges."""

    def __init__(self, unary: np.ndarray | None = None, pairs: np.ndarray | None = None):
        labels = len(KINDS) + 1
        self.unary = np.zeros((N_FEATURES, labels)) if unary is None else unary
        self.pairs = np.zeros((2, labels, labels)) if pairs is None else pairs

    def fit(self, graph: Graph, steps: int = 200) -> None:
        """Maximise the pseudo-likelihood of the labels by gradient steps."""
        shapes, labels = np.array(graph.shapes), np.array(graph.labels)
        a, b, kind = np.array(graph.edges, np.int64).reshape(-1, 3).T
        truth = np.eye(self.unary.shape[1])[labels]
        for _ in range(steps):
            logits = self.unary[shapes].sum(axis=1)
            np.add.at(logits, a, self.pairs[kind, :, labels[b]])
            np.add.at(logits, b, self.pairs[kind, :, labels[a]])
            error = truth - _softmax(logits)
            slope = np.zeros_like(self.unary)
            np.add.at(slope, shapes, error[:, None, :])
            self.unary += 2.0 * (slope / len(labels) - 1e-4 * self.unary)
            if len(a):
                slope = np.zeros_like(self.pairs)
                np.add.at(slope, (kind, slice(None), labels[b]), error[a])
                np.add.at(slope, (kind, slice(None), labels[a]), error[b])
                slope += slope.transpose(0, 2, 1)
                self.pairs += slope / len(a) - 1e-4 * self.pairs

    def marginals(self, graph: Graph) -> np.ndarray:
        """Label probabilities after loopy message passing, with the patterns'
        findings held fixed."""
        labels = np.array(graph.labels)
        own = self.unary[np.array(graph.shapes)].sum(axis=1)
        own[labels > 0] = np.where(np.eye(own.shape[1])[labels[labels > 0]] > 0, 0, -50)
        if not graph.edges:
            return _softmax(own)
        a, b, kind = np.array(graph.edges, np.int64).T
        source, target, kind = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([kind, kind])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + self.pairs[kind]
            top = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(axis=1)) + top[:, 0]
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def find_spans(texts: list[str | None], field: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text: the patterns' spans, and all spans."""
    graph, base = Graph(), []
    for number, text in enumerate(texts):
        base.append(base_spans(text or ""))
        graph.add(number, text or "", base[-1])
    everything = [list(spans) for spans in base]
    if graph.places:
        chance = field.marginals(graph)
        best = chance.argmax(axis=1)
        new = (np.array(graph.labels) == 0) & (best > 0) & (chance.max(axis=1) >= CERTAIN)
        for node in np.flatnonzero(new):
            number, start, end = graph.places[node]
            everything[number].append((start, int(best[node]) - 1, end))
    return [(spans, sorted(every)) for spans, every in zip(base, everything)]


def written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def training_sample(documents: DataFrame) -> DataFrame:
    """An even sample of at most about :data:`TRAINING_TEXTS` texts that hold a
    digit or an at-sign.  Copies of a text are drawn one by one."""
    useful = documents.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text", "doc_id").alias("place"))
    share = min(1.0, TRAINING_TEXTS / max(1, documents.count()))
    return useful.where(F.pmod("place", F.lit(1_000_000)) < int(share * 1_000_000))


def train(documents: DataFrame) -> SkipChainField:
    """Fit the field on the :func:`training_sample`."""
    sample = training_sample(documents)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph, field = Graph(), SkipChainField()
        texts = sorted(text for batch in batches for text in batch["text"])
        for number, text in enumerate(texts):
            graph.add(number, text, base_spans(text))
        if graph.places:
            field.fit(graph)
        yield pd.DataFrame({"unary": [field.unary.tobytes()], "pairs": [field.pairs.tobytes()]})

    fitted = sample.select("text").repartition(1).mapInPandas(fit, "unary binary, pairs binary").first()
    empty = SkipChainField()
    if fitted is None:
        return empty
    return SkipChainField(
        np.frombuffer(fitted["unary"]).reshape(empty.unary.shape), np.frombuffer(fitted["pairs"]).reshape(empty.pairs.shape)
    )


def personal_data(documents: DataFrame) -> DataFrame:
    """Per document: the patterns' findings by kind with their digest, and all
    spans as text (kind:start:end in characters, end exclusive)."""
    field = train(documents)
    shared = documents.sparkSession.sparkContext.broadcast((field.unary, field.pairs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SkipChainField(*shared.value)
        for batch in batches:
            found = find_spans(batch.column(1).to_pylist(), own)
            counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64()) for kind in range(len(KINDS))]
            digests = [sha256(written(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([written(every) for _, every in found], pa.string())],
                names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, {counts}, base_sha256 string, spans string")
