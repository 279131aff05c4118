"""Hard negatives for contrastive training: rows of another label that score
almost as high against an anchor as its own label's best rows do.

Scores are inner products of whole-numbered vectors, so they are exact.  Most
rows never get one.  Every vector stores its angles to a few reference
directions.  By the triangle inequality, the angle between two vectors is at
least the difference and at most the sum of their angles to any reference, which
bounds the cosine; times the norms it bounds the score.  Rows are kept sorted by
their nearest reference and the angle to it, so the bounds hold for a whole run
of neighbours at once, and a run is scored only if its bounds overlap a window
of scores that an anchor looks for.

Anchors and rows meet in blocks of bounded size.  Each block gives its best few
rows per anchor, and only these are compared across blocks.

Defined results for odd input: rows with a null label, a null vector, or a null
or non-finite component take no part, and neither do vectors so long that scores
might not fit a long (see :data:`LONGEST`).  A shorter vector counts as filled up
with zeros.  A repeated id counts as another row; rows repeated in whole can be
each other's positives.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.storage import stored

POSITIVES, NEGATIVES = 5, 5
# A hard negative scores between this percentage of a positive's score and all
# of it.
LEAST_PERCENT = 80
# A component x becomes the whole number floor(SCALE * x).
SCALE = 256
# Reference directions: vectors of the table, drawn by a hash of their ids.
REFERENCES = 24
# Rows of a block, and numbers in the vectors of a block of anchors.
BLOCK_ROWS = 10_000
BLOCK_NUMBERS = 2_000_000
# Rows that are bounded together, and scores that are held at once.
RUN_ROWS = 256
HELD_SCORES = 4_000_000
# Vectors of this length or more take no part.
LONGEST = 2.0**28
# Angles are rounded; bounds give way by this much (in radians).
SLACK = 1e-6


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` (whole numbers as 64-bit floats) of the
    rows that can take part."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = []
            for values in batch.column("vector").to_pylist():
                vector = None
                if values and None not in values:
                    with np.errstate(all="ignore"):
                        numbers = np.floor(SCALE * np.asarray(values, np.float64))
                        if np.sqrt(numbers @ numbers) < LONGEST:  # false for nan
                            vector = numbers.tobytes()
                vectors.append(vector)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(vectors, pa.binary())], names=["id", "label", "vector"])

    named = embeddings.select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    kind = named.schema["label"].dataType.simpleString()
    usable = named.where("label IS NOT NULL AND id IS NOT NULL").mapInArrow(convert, f"id long, label {kind}, vector binary")
    return usable.where("vector IS NOT NULL")


def matrix(vectors: list[bytes] | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``width``."""
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), np.float64).reshape(-1, width)


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference; a zero vector's are all 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.divide(vectors @ references.T, norms, out=np.ones((len(vectors), len(references))), where=norms > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, bounds of its scores with all vectors whose angles to
    the references lie between ``low`` and ``high`` and whose norms lie between
    ``shortest`` and ``longest``."""
    own = anchors["angles"]
    nearest = np.maximum(np.maximum(own - high, low - own).max(axis=1), 0) - SLACK
    farthest = np.minimum(own + high, 2 * np.pi - own - low).min(axis=1) + SLACK
    top, bottom = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    # The longest vector gives the extreme where the cosine has its sign.
    upper = anchors["norm"] * np.where(top > 0, longest, shortest) * top
    lower = anchors["norm"] * np.where(bottom < 0, longest, shortest) * bottom
    room = 1 + 1e-9 * anchors["norm"] * longest
    return lower - room, upper + room


def exact_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, as 64-bit integers."""
    largest = np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    if largest < 2.0**52:  # every partial sum is exact
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best(found: pd.DataFrame, of: list[str], most: int) -> pd.DataFrame:
    """The first ``most`` rows for each value of the columns ``of``: highest
    scores first, ties by id."""
    ranked = found.sort_values(["score", "id"], ascending=[False, True], kind="stable")
    return ranked.groupby(of, sort=False).head(most)


def _search(anchors: pd.DataFrame, rows: pd.DataFrame, references: np.ndarray, windows: bool) -> pd.DataFrame:
    """The best rows of a block for each of a block of anchors.

    Without ``windows``: other rows of the anchor's label.  With them: rows of
    other labels whose score lies in a window ``low`` to ``high``; there is one
    line of ``anchors`` for each window."""
    width = references.shape[1]
    seekers = anchors.drop_duplicates("row", ignore_index=True)
    a = matrix(seekers["vector"], width)
    known = {"angles": angles(a, references), "norm": np.linalg.norm(a, axis=1)}
    own_label, own_row = seekers["label"].to_numpy(), seekers["row"].to_numpy()
    if windows:
        spans = anchors.groupby("row").agg(low=("low", "min"), high=("high", "max")).loc[own_row]
        low, high = spans["low"].to_numpy(), spans["high"].to_numpy()
    else:
        low, high = np.full(len(a), np.iinfo(np.int64).min), np.full(len(a), np.iinfo(np.int64).max)
    rows = rows.sort_values(["nearest", "angle", "id"], ignore_index=True)
    found = []
    for start in range(0, len(rows), RUN_ROWS):
        run = rows.iloc[start : start + RUN_ROWS]
        x = matrix(run["vector"], width)
        theirs, norms, label = angles(x, references), np.linalg.norm(x, axis=1), run["label"].to_numpy()
        lower, upper = score_bounds(known, theirs.min(axis=0), theirs.max(axis=0), norms.min(), norms.max())
        seeking = np.flatnonzero((upper >= low) & (lower <= high))
        for some in np.array_split(seeking, 1 + len(seeking) * RUN_ROWS // HELD_SCORES):
            if not len(some):
                continue
            scores = exact_scores(a[some], x)
            same = own_label[some, None] == label
            if windows:
                hit = ~same & (scores >= low[some, None]) & (scores <= high[some, None])
            else:
                hit = same & (own_row[some, None] != run["row"].to_numpy()) & (scores >= low[some, None])
            at, which = np.nonzero(hit)
            hits = pd.DataFrame({"anchor": own_row[some][at], "id": run["id"].to_numpy()[which], "score": scores[at, which]})
            if windows:
                hits = hits.merge(anchors[["row", "window", "low", "high"]].rename(columns={"row": "anchor"}), on="anchor")
                hits = _best(hits[(hits["score"] >= hits["low"]) & (hits["score"] <= hits["high"])], ["anchor", "window"], NEGATIVES)
            else:
                hits = _best(hits, ["anchor"], POSITIVES)
                # Later runs only matter if they can reach an anchor's last place.
                last = hits.groupby("anchor")["score"].agg(["size", "min"])
                last = last[last["size"] == POSITIVES]["min"]
                place = pd.Series(np.arange(len(own_row)), own_row)[last.index].to_numpy()
                low[place] = np.maximum(low[place], last.to_numpy())
            found.append(hits)
    keys = ["anchor", "window"] if windows else ["anchor"]
    if not found:
        return pd.DataFrame({name: pd.Series(dtype="int64") for name in [*keys, "id", "score"]})
    return _best(pd.concat(found), keys, NEGATIVES if windows else POSITIVES)[[*keys, "id", "score"]]


def _blocks_meet(anchors: DataFrame, rows: DataFrame, references: np.ndarray, windows: bool) -> DataFrame:
    """:func:`_search` for every block of anchors with every block of rows that
    it was sent to (``row_block``)."""

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame() if left.empty or right.empty else _search(left, right, references, windows)

    key = ["row_block", "anchor_block"]
    layout = "anchor long, " + ("window long, " if windows else "") + "id long, score long"
    return anchors.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(search, layout)


def _rank(order: list[Column], *of: str) -> Column:
    return F.row_number().over(Window.partitionBy(*of).orderBy(*order))


def hard_negatives(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` (``vec_id``, ``embedding``,
    ``label``) for whose ``vec_id`` ``is_anchor`` holds.

    An anchor's positives are its :data:`POSITIVES` best other rows of the same
    label.  For each there are up to :data:`NEGATIVES` rows: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``."""
    usable = stored(whole_vectors(embeddings), "whole-vectors")
    count, longest = usable.agg(F.count("*"), F.max(F.length("vector"))).first()
    width = (longest or 8) // 8
    drawn = usable.where(F.length("vector") > 0).orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()
    references = matrix([r["vector"] for r in drawn], width)
    references = references[np.abs(references).max(axis=1, initial=0) > 0]
    if not len(references):
        references = np.eye(1, width)
    references = references / np.linalg.norm(references, axis=1, keepdims=True)

    @F.pandas_udf("nearest int, angle double")
    def to_nearest(vectors: pd.Series) -> pd.DataFrame:
        found = angles(matrix(vectors, width), references)
        return pd.DataFrame({"nearest": found.argmin(axis=1).astype("int32"), "angle": found.min(axis=1)})

    blocks = max(1, -(-count // BLOCK_ROWS))
    placed = usable.withColumn("to", to_nearest("vector")).select("id", "label", "vector", "to.nearest", "to.angle")
    placed = placed.repartitionByRange(blocks, "label", "nearest", "angle", "id")
    rows = stored(placed.select("*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("row_block")), "placed-vectors")

    chosen = rows.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id")
    anchor_blocks = max(1, -(-chosen.count() * width // BLOCK_NUMBERS))
    anchor_block = F.pmod(F.xxhash64("row"), F.lit(anchor_blocks)).cast("int").alias("anchor_block")
    anchors = stored(chosen.select("row", "id", "label", "vector", anchor_block), "anchors")
    dealt = rows.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))

    holding = stored(rows.select("label", "row_block").distinct(), "blocks-of-labels")
    own_label = _blocks_meet(anchors.join(holding, "label"), dealt, references, windows=False)
    best_first = [F.desc("score"), F.asc("id")]
    positives = own_label.withColumn("window", _rank(best_first, "anchor")).where(F.col("window") <= POSITIVES)
    positives = stored(positives.select("anchor", F.col("window").cast("long"), F.col("id").alias("positive_id"), F.col("score").alias("high")), "positives")

    # Negative scores have no window: 80% of one is more than all of it.
    windows = positives.where("high >= 0").withColumn("low", F.expr(f"high - high * {100 - LEAST_PERCENT} DIV 100"))
    sought = anchors.join(windows, F.col("row") == F.col("anchor"))
    last_block = holding.agg(F.max("row_block")).first()[0] or 0
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(last_block)))
    others = _blocks_meet(sought.drop("anchor", "positive_id").withColumn("row_block", everywhere), dealt, references, windows=True)
    ranked = others.withColumn("rank", _rank(best_first, "anchor", "window")).where(F.col("rank") <= NEGATIVES)
    names = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return (
        ranked.join(positives, ["anchor", "window"])
        .join(names, "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
    )
