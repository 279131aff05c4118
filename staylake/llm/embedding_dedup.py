"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere; a vector belongs to it when their inner
product is high enough.  The directions form a product code: the vector is
split into blocks, each block has its own random codewords, and every
combination of codewords is one direction.  So a vector finds all filters it
belongs to from a few block products, best codewords first, without trying
each direction.  Vectors that share a filter and a label are compared exactly.

Equal vectors under one label form a class and are compared once, so links
are counted per class, not per pair of copies.

Defined results for odd input: vectors that are null, zero, or hold nulls or
non-finite numbers, and vectors without a label, link with nothing.  Vectors
of different length never link.  A repeated id counts as another vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.components import connected_components
from staylake.llm.storage import stored

# Vectors link when their cosine is at least this.
SIMILAR = 0.98
BLOCKS = 3
# Directions for each vector of the table.  More vectors get more directions, so
# a filter holds as many of them at every size and the pairs to compare grow in
# proportion.
DIRECTIONS_PER_VECTOR = 5
LEAST_CODEWORDS = 16
# Directions that a vector belongs to: about, and at least.  Two vectors at the
# threshold share several of them.
FILTERS_PER_VECTOR = 48


def codewords_for(vectors: int) -> int:
    """Codewords of a block, for a table of this many vectors."""
    return max(LEAST_CODEWORDS, math.ceil((DIRECTIONS_PER_VECTOR * vectors) ** (1 / BLOCKS)))


def codebooks(width: int, codewords: int) -> list[np.ndarray]:
    """Random unit codewords for each block of a vector of ``width``.  A block
    has two components or more, as a single one knows only two directions, and no
    more codewords than its width has room for: filters much narrower than the
    angle between similar vectors would part them."""
    random = np.random.default_rng(width)
    books = []
    for part in np.array_split(np.arange(width), min(BLOCKS, max(1, width // 2))):
        words = random.standard_normal((min(codewords, 4 ** len(part)), len(part)))
        books.append(words / np.linalg.norm(words, axis=1, keepdims=True))
    return books


def filter_threshold(books: list[np.ndarray], width: int) -> float:
    """Inner product that random unit vectors reach with about
    :data:`FILTERS_PER_VECTOR` directions."""
    random = np.random.default_rng(1)
    sample = random.standard_normal((100, width))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    products = block_products(sample, books)
    reached = []
    for i in range(len(sample)):
        # Nothing exceeds the sum of the best products, so the search from there
        # goes down until there are enough.
        own = [p[i] for p in products]
        sums = np.sort(_decoded(own, sum(p.max() for p in own))[0])[::-1]
        reached.append(sums[min(FILTERS_PER_VECTOR, len(sums)) - 1])
    return float(np.quantile(reached, 0.9))


def block_products(vectors: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    edges = np.cumsum([0, *(b.shape[1] for b in books)])
    return [vectors[:, a:b] @ book.T for a, b, book in zip(edges, edges[1:], books)]


def _decoded(products: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Inner products and numbers of all directions that reach ``threshold``."""
    rest = np.cumsum([0.0, *(p.max() for p in reversed(products))])[::-1]
    sums, codes = np.zeros(1), np.zeros(1, np.int64)
    for own, best_after in zip(products, rest[1:]):
        total = sums[:, None] + own[None, :]
        at, word = np.nonzero(total + best_after >= threshold)
        sums, codes = total[at, word], codes[at] * len(own) + word
    if len(codes) < min(FILTERS_PER_VECTOR, math.prod(map(len, products))):
        return _decoded(products, threshold - 0.02)
    return sums, codes


def decode(products: list[np.ndarray], threshold: float) -> list[int]:
    """All directions whose inner product reaches ``threshold``, for the block
    products of one vector.  Branches that cannot reach it are not followed.
    For a vector with too few of them the threshold is lowered."""
    return _decoded(products, threshold)[1].tolist()


def _usable(vector: list | None) -> np.ndarray | None:
    if not vector or None in vector:
        return None
    values = np.asarray(vector, np.float64)
    # Scaling first keeps very large and very small numbers in range.
    largest = np.abs(values).max()
    return values / largest if np.isfinite(largest) and largest > 0 else None


def filters(vectors: DataFrame) -> DataFrame:
    """``vec``, its ``label`` and every ``filter`` it belongs to."""
    codewords = codewords_for(vectors.count())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, tuple[list[np.ndarray], float]] = {}
        for batch in batches:
            lists = []
            for vector in batch.column("embedding").to_pylist():
                values = np.asarray(vector, np.float64)
                values = values / np.abs(values).max()
                width = len(values)
                if width not in codes:
                    codes[width] = (books := codebooks(width, codewords)), filter_threshold(books, width)
                books, threshold = codes[width]
                products = [p[0] for p in block_products((values / np.linalg.norm(values))[None, :], books)]
                lists.append(decode(products, threshold))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec"), batch.column("label"), pa.array(lists, pa.list_(pa.int64()))], names=["vec", "label", "filters"]
            )

    kind = vectors.schema["label"].dataType.simpleString()
    lists = vectors.select("vec", "label", "embedding").mapInArrow(found, f"vec long, label {kind}, filters array<long>")
    return lists.select("vec", "label", F.explode("filters").alias("filter"))


def linked(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose cosine is at least :data:`SIMILAR`."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = [batch.column(side).value_lengths().to_numpy() for side in ("left", "right")]
            keep = np.zeros(len(batch), bool)
            for width in np.unique(widths[0]):
                # Vectors of one width make a matrix each.
                same = (widths[0] == width) & (widths[1] == width)
                x, y = (part.flatten().to_numpy().reshape(-1, width) for part in batch.filter(pa.array(same)).select(["left", "right"]).columns)
                x, y = (m / np.abs(m).max(axis=1, keepdims=True) for m in (x, y))
                sizes = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
                keep[same] = (x * y).sum(axis=1) / sizes >= SIMILAR
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = vectors.select(F.col("vec").alias("a"), F.col("embedding").alias("left"))
    right = vectors.select(F.col("vec").alias("b"), F.col("embedding").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(close, "a long, b long")


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links`` (other vectors with the same label
    and a cosine of at least :data:`SIMILAR`), ``component_id`` (the smallest
    id it is connected with, itself included) and ``kept``."""

    @F.pandas_udf("boolean")
    def usable(vectors: pd.Series) -> pd.Series:
        return pd.Series([v is not None and _usable(list(v)) is not None for v in vectors], dtype=bool)

    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("digest", F.when(F.col("label").isNotNull() & usable("embedding"), F.sha2(F.to_json(F.struct("embedding")), 256)))
    rows = stored(rows, "vectors")
    able = rows.where(F.col("digest").isNotNull() & F.col("vec_id").isNotNull())
    classes = able.groupBy("label", "digest").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # Classes get numbers of their own, as two may have the same smallest id.
    classes = stored(classes.withColumn("vec", F.monotonically_increasing_id()), "vector-classes")
    first = able.withColumnRenamed("vec_id", "first_id").join(classes.drop("copies"), ["first_id", "label", "digest"])
    first = stored(first.select("vec", "label", "embedding").dropDuplicates(["vec"]), "vector-leaders")

    members = stored(filters(first), "filters")
    other = members.withColumnRenamed("vec", "other")
    pairs = members.join(other, ["label", "filter"]).where(F.col("vec") < F.col("other"))
    links = stored(linked(pairs.select(F.col("vec").alias("a"), F.col("other").alias("b")).distinct(), first), "vector-links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = both.join(classes.select(F.col("vec").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("partners"))
    joined = (
        classes.join(partners, F.col("vec") == F.col("a"), "left")
        .join(connected_components(links), F.col("vec") == F.col("node"), "left")
        .select(
            F.col("label").alias("class_label"),
            F.col("digest").alias("class_digest"),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"),
            F.coalesce("component", "vec").alias("joined_class"),
            "first_id",
        )
    )
    joined = stored(joined, "vector-components")
    smallest = joined.groupBy("joined_class").agg(F.min("first_id").alias("component"))
    joined = joined.drop("first_id").join(smallest, "joined_class")
    found = rows.join(joined, (F.col("digest") == F.col("class_digest")) & (F.col("label") == F.col("class_label")), "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
