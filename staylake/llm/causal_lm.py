"""Language-model scores: a small causal self-attention model on subword ids,
beside a unigram model of words.

Predicting one of 50,000 subwords directly would cost far more than the
attention itself.  So subwords are sorted into classes: each of the commonest
is a class of its own, the rest share classes of about equal weight.  Counts
of neighbouring subwords give a first guess of the next class; attention
corrects it by what stands further back.  The same counts give the subword
within its class.  Together they are a proper probability of the whole text.

Texts are read in overlapping windows.  Each window predicts only the tokens
that no earlier window has predicted, so every token counts once, with at
least :data:`WINDOW` - :data:`STRIDE` tokens before it once the text is that
long.

Every text is split into subwords once; training and scoring read the stored
ids.  The attention is trained in numpy on every token of all training texts.
They are dealt into :data:`ROUNDS`.  In each round every partition goes on from the
same weights with its own texts, and the weights it reaches are averaged.

Defined results for odd input: a null or empty text is just its end.  Without
training texts all subwords and words are equally likely.  Repeated rows are
scored one by one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.storage import stored
from staylake.llm.subwords import encoder, ranks_path

WINDOW, STRIDE = 32, 24
WIDTH, OWN_CLASSES, SHARED_CLASSES = 16, 120, 8
ROUNDS, BATCH_WINDOWS = 4, 96
# Windows scored at once, and rows of class chances worked on at once; few
# enough to stay in a processor's cache.
SCORED_WINDOWS, CLASS_ROWS = 64, 384
# Subwords whose neighbours are counted at once.
COUNTED_SUBWORDS = 2_000_000
# At most this many of the commonest words are held by every worker; all others
# are looked up by a join.
COMMON_WORDS = 150_000
# At most this many of the commonest pairs of neighbouring subwords are held by
# every worker; all others share what their first subword leaves to its classes.
COMMON_PAIRS = 1_000_000
# What each held pair gives up for pairs that were not seen or are not held.
DISCOUNT = 0.75
# Which tokens of a window each of its tokens sees: itself and those before it.
PAST = np.tri(WINDOW, dtype=np.float32)
# Powers of two are faster than those of e.
LOG2_E = np.float32(math.log2(math.e))
# How many sightings of a subword the overall class shares are worth beside it.
PRIOR_SIGHTINGS = 5
# Distinct words a task counts before it hands on partial counts.
COUNTED_WORDS = 400_000
# The end of a text, counted as a word; no word contains a blank.
END_WORD = b" "


class Classes:
    """Subword classes, and chances of classes and of subwords within them."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.5
        order = np.argsort(-smooth, kind="stable")
        self.of = np.empty(len(counts), np.int64)
        self.of[order[:OWN_CLASSES]] = np.arange(OWN_CLASSES)
        weight = np.cumsum(smooth[order[OWN_CLASSES:]])
        self.of[order[OWN_CLASSES:]] = OWN_CLASSES + np.minimum(SHARED_CLASSES - 1, weight * SHARED_CLASSES // weight[-1]).astype(int)
        totals = np.bincount(self.of, smooth, OWN_CLASSES + SHARED_CLASSES)
        self.within = np.log10(smooth / np.maximum(totals, 0.5)[self.of])
        self.shares = totals / totals.sum()
        self.follow(np.zeros((len(counts), len(totals)), np.float32), np.zeros(0, np.int64), np.zeros(0))

    def follow(self, after: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        """Learn from neighbours: ``after`` counts the classes that follow each
        subword, ``times`` the held ``pairs`` (first * vocabulary + second)."""
        size, classes = after.shape
        # The next class's chances, by the subword before it.
        self.next = ((after + PRIOR_SIGHTINGS * self.shares + 1e-9) / (after.sum(axis=1, keepdims=True) + PRIOR_SIGHTINGS)).astype(np.float32)
        kept = times - DISCOUNT
        first, second = np.divmod(pairs, size)
        cell = first * classes + self.of[second]
        seen = after.ravel()
        left = seen - np.bincount(cell, kept, size * classes)
        # log10 shares that are left to pairs not held.
        self.left = np.log10(np.where(seen > 0, left / np.maximum(seen, 1), 1)).astype(np.float32)
        self.pairs = pd.Index(pairs)
        self.pair_logs = np.log10((kept + left[cell] * 10 ** self.within[second]) / seen[cell])

    def within_logs(self, before: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """log10 chances of subwords within their classes, by those before."""
        logs = self.left[before * self.next.shape[1] + self.of[wanted]] + self.within[wanted]
        at = self.pairs.get_indexer(before * len(self.of) + wanted)
        held = np.flatnonzero(at >= 0)
        logs[held] = self.pair_logs[at[held]]
        return logs


def exponentials(logits: np.ndarray, weights: np.ndarray | float = 1.0, power: np.ufunc = np.exp) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """``weights`` * ``power``(``logits`` - shift), its row totals, and the shift.

    Finding each row's maximum costs more than the exponentials, so rows are
    shifted by it only if some total would leave the range of the numbers."""
    # A product with ones adds up short rows faster than sum does.
    ones = np.ones((logits.shape[-1], 1), np.float32)
    with np.errstate(over="ignore", invalid="ignore"):
        powers = power(logits)
        powers *= weights
        total = powers @ ones
    if not total.size or (total.min() > 1e-20 and total.max() < 1e20):
        return powers, total, 0.0
    with np.errstate(divide="ignore"):
        logits = logits + np.float32(1 / math.log(power(1.0))) * np.log(weights, dtype=np.float32)
    top = logits.max(axis=-1, keepdims=True)
    powers = power(logits - top)
    return powers, powers @ ones, top


class AttentionModel:
    """One causal self-attention layer that corrects the guess of the next class.

    All weights are rows of one table, so that models can be averaged row by
    row.  An untrained model leaves the guess as it is."""

    def __init__(self, vocabulary: int, seed: int = 7):
        random = np.random.default_rng(seed)
        shapes = {
            "tokens": (vocabulary, 0.3),
            "places": (WINDOW, 0.1),
            "query": (WIDTH, 0.25),
            "key": (WIDTH, 0.25),
            "value": (WIDTH, 0.25),
            "out": (OWN_CLASSES + SHARED_CLASSES, 0.0),
        }
        self.table = np.concatenate([random.standard_normal((rows, WIDTH)) * scale for rows, scale in shapes.values()]).astype(np.float32)
        ends = np.cumsum([rows for rows, _ in shapes.values()])
        self.parts = dict(zip(shapes, np.split(self.table, ends[:-1])))

    def meeting(self) -> np.ndarray:
        """Queries meet keys in one product: (x query) (x key)' = (x meeting) x'."""
        return self.parts["query"] @ self.parts["key"].T * np.float32(WIDTH**-0.5)

    def attend(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the layer knows after each token of the windows ``ids``: the
        last of the returned arrays; the others serve training."""
        p = self.parts
        x = p["tokens"].take(ids, axis=0)
        x += p["places"][: ids.shape[1]]
        rows, turned = x.reshape(-1, WIDTH), x.transpose(0, 2, 1).copy()
        asked = (rows @ (self.meeting() * LOG2_E)).reshape(x.shape)
        powers, total, _ = exponentials(asked @ turned, PAST, np.exp2)
        seen = powers @ x
        seen /= total
        mixed = seen.reshape(-1, WIDTH) @ p["value"]
        mixed += rows
        return x, turned, powers, total, seen, mixed

    def class_powers(self, mixed: np.ndarray, before: np.ndarray, after: np.ndarray) -> Iterator[tuple]:
        """For blocks of rows: their slice, the logits (to base 2) that correct
        the first guess of the next class, that guess, and the
        :func:`exponentials` of both.

        ``after`` has the first guess by the subword ``before``."""
        weights = (self.parts["out"].T * LOG2_E).copy()
        for i in range(0, len(mixed), CLASS_ROWS):
            part = slice(i, i + CLASS_ROWS)
            logits, guess = mixed[part] @ weights, after.take(before[part], axis=0)
            yield part, logits, guess, *exponentials(logits, guess, np.exp2)

    def class_logs(self, mixed: np.ndarray, before: np.ndarray, after: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """log10 chances of the ``wanted`` next classes."""
        logs = np.empty(len(mixed), np.float32)
        for part, logits, guess, _, total, top in self.class_powers(mixed, before, after):
            at = np.arange(len(logits)) * logits.shape[1] + wanted[part]
            logs[part] = (logits.take(at) - np.ravel(top)) * math.log10(2) + np.log10(guess.take(at) / total[:, 0])
        return logs

    def slopes(self, ids: np.ndarray, targets: np.ndarray, real: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the table that matter for ``ids``, and their gradients of
        the mean loss over the ``real`` targets.

        ``after`` has the chances of the next class by the subword before it."""
        p = self.parts
        x, turned, powers, total, seen, mixed = self.attend(ids)

        def flat(a: np.ndarray) -> np.ndarray:
            return a.reshape(-1, WIDTH)

        share = (real / max(1, real.sum())).reshape(-1, 1)
        d_mixed, d_out = np.empty_like(mixed), np.zeros_like(p["out"])
        for part, _, _, error, whole, _ in self.class_powers(mixed, ids.ravel(), after):
            error.ravel()[np.arange(len(error)) * error.shape[1] + targets.ravel()[part]] -= whole[:, 0]
            scale = share[part] / whole
            d_mixed[part] = error @ p["out"] * scale
            d_out += error.T @ (mixed[part] * scale)
        d_seen = (d_mixed @ p["value"].T).reshape(x.shape)
        d_seen /= total
        d_scores = d_seen @ turned
        d_scores -= (d_seen * seen) @ np.ones((WIDTH, 1), np.float32)
        d_scores *= powers
        d_asked, meeting = flat(d_scores @ x), self.meeting()
        d_x = d_asked @ meeting.T
        d_x += d_mixed
        d_x += flat(powers.transpose(0, 2, 1) @ d_seen)
        d_x += flat(d_scores.transpose(0, 2, 1) @ x) @ meeting
        d_meeting = flat(x).T @ d_asked * np.float32(WIDTH**-0.5)
        # Add up the gradients of each subword.
        found = np.flatnonzero(np.bincount(ids.ravel(), minlength=len(p["tokens"])))
        number = np.empty(len(p["tokens"]), np.int64)
        number[found] = np.arange(len(found)) * WIDTH
        cells = number.take(ids.ravel())[:, None] + np.arange(WIDTH)
        slopes = [
            np.bincount(cells.ravel(), d_x.ravel()).reshape(-1, WIDTH),
            d_x.reshape(x.shape).sum(axis=0),
            d_meeting @ p["key"],
            d_meeting.T @ p["query"],
            flat(seen).T @ d_mixed,
            d_out,
        ]
        return np.append(found, np.arange(len(p["tokens"]), len(self.table))), np.concatenate(slopes, dtype=np.float32)

    def fit(self, windows: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], after: np.ndarray) -> np.ndarray:
        """Adam steps, one for each batch of ``windows``, on the rows that it
        touches.  Returns how many steps touched each row."""
        mean, spread, touched = np.zeros_like(self.table), np.zeros_like(self.table), np.zeros(len(self.table))
        for step, batch in enumerate(windows, 1):
            rows, slope = self.slopes(*batch, after)
            touched[rows] += 1
            mean[rows] = m = 0.9 * mean[rows] + 0.1 * slope
            spread[rows] = s = 0.99 * spread[rows] + 0.01 * slope**2
            self.table[rows] -= (0.01 / (1 - 0.9**step)) * m / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return touched


def cut_windows(texts: list[np.ndarray], start: int, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets, which targets to count, and each window's text.

    ``start`` stands before the first token of every text.  Every token of a
    text is a counted target exactly once."""
    inputs, targets, fresh, owners = [], [], [], []
    for number, ids in enumerate(texts):
        line = np.concatenate([[start], ids])
        steps = max(0, -(-(len(ids) - WINDOW) // stride)) + 1
        padded = np.zeros((steps - 1) * stride + WINDOW + 1, np.int64)
        padded[: len(line)] = line
        at = np.arange(steps)[:, None] * stride + np.arange(WINDOW)
        counted = at < len(ids)
        counted[1:, : WINDOW - stride] = False
        inputs.append(padded[at])
        targets.append(padded[at + 1])
        fresh.append(counted)
        owners.append(np.full(steps, number))
    return tuple(np.concatenate(part) for part in (inputs, targets, fresh, owners))


def score_texts(texts: list[np.ndarray], model: AttentionModel, classes: Classes, start: int) -> np.ndarray:
    """log10 probability of each text."""
    inputs, targets, fresh, owners = cut_windows(texts, start)
    before, wanted = inputs[fresh], targets[fresh]
    sought, logs, done = classes.of.take(wanted), classes.within_logs(before, wanted), 0
    for i in range(0, len(inputs), SCORED_WINDOWS):
        mixed = model.attend(inputs[i : i + SCORED_WINDOWS])[-1].take(np.flatnonzero(fresh[i : i + SCORED_WINDOWS]), axis=0)
        part = slice(done, done := done + len(mixed))
        logs[part] += model.class_logs(mixed, before[part], classes.next, sought[part])
    return np.bincount(np.repeat(owners, fresh.sum(axis=1)), logs, len(texts))


def text_ids(subwords, text: str | None, end: int) -> np.ndarray:
    return np.append(np.frombuffer(subwords.encode(text), "<u4").astype(np.min_scalar_type(end)), np.min_scalar_type(end).type(end))


def _read_ids(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    return [np.frombuffer(ids, np.min_scalar_type(size - 1)) for ids in batch.column("ids").to_pylist()]


def _learn_classes(training: DataFrame, size: int) -> Classes:
    """Classes from the counts of all neighbouring subwords."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def partial() -> pa.RecordBatch:
            # Every text ends with the token that stands before the next.
            ids = np.concatenate([[size - 1], *texts])
            pairs, times = np.unique((ids[:-1] * size + ids[1:]).astype(np.min_scalar_type(size * size)), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times)], names=["pair", "n"])

        texts: list[np.ndarray] = []
        for batch in batches:
            texts += _read_ids(batch, size)
            if sum(map(len, texts)) > COUNTED_SUBWORDS:
                yield partial()
                texts.clear()
        yield partial()

    pairs = stored(training.select("ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "subword-pairs")
    # One row per subword of a fixed vocabulary.
    single = pairs.groupBy((F.col("pair") % size).alias("id")).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[single["id"].to_numpy()] = single["n"].to_numpy()
    classes = Classes(counts)
    of, width = classes.of, len(classes.shares)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = np.divmod(batch.column(0).to_numpy(), size)
            yield pa.RecordBatch.from_arrays([pa.array(first * width + of[second]), batch.column(1)], names=["cell", "n"])

    # At most one row per subword and class.
    cells = pairs.select("pair", "n").mapInArrow(classify, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    after = np.zeros(size * width)
    after[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    held = common_words(pairs, COMMON_PAIRS).toArrow()
    classes.follow(after.reshape(size, width), held["pair"].to_numpy(), held["n"].to_numpy())
    return classes


def _train_attention(training: DataFrame, classes: Classes, size: int) -> AttentionModel:
    """Train on all texts, each in its turn, averaging over partitions."""
    spark, model = training.sparkSession, AttentionModel(size)
    guesses = spark.sparkContext.broadcast((classes.of, classes.next))
    columns = [f"w{i}" for i in range(WIDTH)]
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(model.table)

        def fit(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            (of, after), own, random = guesses.value, AttentionModel(size), np.random.default_rng(11)
            own.table[:] = start.value

            def windows() -> Iterator[tuple[np.ndarray, ...]]:
                for batch in batches:
                    texts = _read_ids(batch, size)
                    if not texts:
                        continue
                    inputs, targets, fresh, _ = cut_windows(texts, size - 1, WINDOW)
                    for i in np.array_split(random.permutation(len(inputs)), -(-len(inputs) // BATCH_WINDOWS)):
                        yield inputs[i], of[targets[i]], fresh[i].astype(np.float32)

            touched = own.fit(windows(), after)
            rows = np.flatnonzero(touched)
            sums = own.table[rows] * touched[rows, None]
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(touched[rows]), *map(pa.array, sums.T.copy())], names=["row", "touched", *columns])

        schema = ", ".join(["row long, touched double", *(f"{c} double" for c in columns)])
        learnt = training.where(F.col("turn") == turn).select("ids").mapInArrow(fit, schema)
        # A row counts by how often a partition has trained it.
        means = learnt.groupBy("row").agg(*((F.sum(c) / F.sum("touched")).alias(c) for c in columns)).toArrow()
        model.table[means["row"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], axis=1)
    return model


def text_tokens(text: str | None) -> list[bytes]:
    """Words split at ASCII blanks, A-Z in lower case, and the text's end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END_WORD]


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def partial() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(text_tokens(text))
            if len(seen) > COUNTED_WORDS:
                yield partial()
                seen.clear()
        yield partial()

    return training.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int) -> DataFrame:
    """The commonest words (or pairs) of ``counts``, ``most`` at the most.

    Sorting for them would send as many words from every partition to one
    place.  So words are put into levels by count, a few hundred at any size,
    and the highest levels that fit are taken whole."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    held, lowest = 0, math.inf
    for row in levels:
        held += row["words"]
        if held > most:
            break
        lowest = row["level"]
    return counts.where(level >= F.lit(float(lowest)))


def language_scores(documents: DataFrame, held_out: Column, vocabulary: str | None = None) -> DataFrame:
    """Score all ``documents``, learning only from those not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by smoothed word counts) and ``score`` (log10
    probability by the attention model)."""
    spark, path = documents.sparkSession, vocabulary or ranks_path()
    size = encoder(path).vocabulary_size + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    training = texts.where(~F.col("held_out"))

    counts = stored(word_counts(training), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r["word"]): r["n"] for r in common_words(counts, COMMON_WORDS).collect()}
    whole = math.log10(n + 0.5 * (v + 1))

    shared_words = spark.sparkContext.broadcast(common)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = {word: math.log10(count + 0.5) - whole for word, count in shared_words.value.items()}
        subwords, trained = encoder(path), 0
        for batch in batches:
            sizes, familiar, base, rare, ids, turns = [], [], [], [], [], []
            for text, apart in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist()):
                tokens = text_tokens(text)
                values = list(map(chance.get, tokens))
                other = [token for token, value in zip(tokens, values) if value is None] if None in values else []
                sizes.append(len(tokens))
                familiar.append(len(tokens) - len(other))
                base.append(math.fsum(filter(None, values)))
                rare.append(other)
                ids.append(text_ids(subwords, text, size - 1).tobytes())
                learnt = apart is False
                turns.append(trained % ROUNDS if learnt else None)
                trained += learnt
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(familiar, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(rare, pa.list_(pa.binary())),
                    pa.array(ids, pa.binary()),
                    pa.array(turns, pa.int32()),
                ],
                names=["doc_id", "held_out", "n_tokens", "familiar", "base", "rare", "ids", "turn"],
            )

    # Texts are split into subwords once, for training and for scoring.  ``turn``
    # is the round that trains on a text; held-out texts have none.
    schema = "doc_id long, held_out boolean, n_tokens long, familiar long, base double, rare array<binary>, ids binary, turn int"
    encoded = stored(texts.select("doc_id", "held_out", "text").mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "subwords")
    learnable = encoded.where(F.col("turn").isNotNull())
    classes = _learn_classes(learnable, size)
    shared = spark.sparkContext.broadcast((classes, _train_attention(learnable, classes, size)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_classes, own_model = shared.value
        for batch in batches:
            scores = score_texts(_read_ids(batch, size), own_model, own_classes, size - 1)
            yield batch.drop_columns(["ids"]).append_column("score", pa.array(scores, pa.float64()))

    schema = "row long, doc_id long, held_out boolean, n_tokens long, familiar long, base double, score double"
    rows = stored(encoded.select("row", "doc_id", "held_out", "n_tokens", "familiar", "base", "ids").mapInArrow(score, schema), "scored")

    # Words outside the common ones: find their counts by a join.
    wanted = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    seen = F.coalesce("n", F.lit(0))
    rest = wanted.join(counts, "word", "left").groupBy(F.col("row").alias("of_row")).agg(
        F.sum(F.col("times") * (F.log10(seen + 0.5) - whole)).alias("rare_base"),
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    return rows.join(rest, F.col("row") == F.col("of_row"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("familiar") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
