"""Near-duplicate documents by MinHash, with every link confirmed.

1. A document is its set of word shingles.  Documents with equal sets form a
   class, and only its smallest document goes on.
2. Universal hash minima of the set, in bands, put similar documents into
   common buckets.  A pair at the threshold misses all of them once in about
   70,000 times.
3. Each bucket's members are compared with its smallest document on their
   full sets.  Confirmed links make first components.
4. Where a bucket still spans several components, all its members outside the
   largest one are compared with everything in the bucket that they are not
   yet connected to, block by block.  So a bucket of thousands of copies costs
   about one comparison per copy, not one per pair, and no connection is lost.
5. Large-star and small-star steps join the links to components.

Defined results for odd input: a text with fewer words than a shingle is one
shingle; one without words, empty or null has none and links with nothing.
Repeated rows are exact copies.  Rows without a document id are not compared
and always kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.components import connected_components
from staylake.llm.id_marks import may_be_among
from staylake.llm.storage import stored

SHINGLE_WORDS = 5
# Links need at least this many hundredths of shared shingles.
SIMILAR_PERCENT = 80
BANDS, BAND_ROWS = 28, 5

# Documents of a bucket that are compared together.
BLOCK_DOCS = 64

_random = np.random.default_rng(20_240_501)
_FACTORS = _random.integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)
_BAND_FACTORS = _random.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles.

    Words are split at ASCII blanks and compared without regard to the case
    of A-Z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    rolled = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        rolled = rolled * _STEP + hashes[i : i + len(rolled)]
    rolled ^= rolled >> np.uint64(31)
    return np.unique(rolled * _STEP)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One bucket key per band, from the minima of the universal hashes."""
    minima = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 512):
        np.minimum(minima, (hashes[i : i + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=minima)
    rows = minima.reshape(BANDS, BAND_ROWS)
    keys = ((rows ^ (rows >> np.uint64(32))) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29))).view(np.int64)


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set and
    its ``bands`` keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, width) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def shingle_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``doc`` and its whole ``shingles`` for the documents in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, width).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
    texts = may_be_among(texts, "doc", wanted).where("_maybe").drop("_maybe")
    # Rows that share an id and differ in text: the class keeps one of them.
    return texts.join(wanted, "doc", "left_semi").mapInArrow(sets, "doc long, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def _close_in_size(x: str, y: str):
    """Sets whose sizes differ too much cannot reach the threshold."""
    return 100 * F.least(x, y) >= SIMILAR_PERCENT * F.greatest(x, y)


def links_between_parts(crowded: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between members of a bucket that ``joined`` has in
    different components.

    Members outside a bucket's largest component are compared with the whole
    bucket.  Both sides meet in blocks of about :data:`BLOCK_DOCS` documents,
    so rows move per block and only confirmed links come out."""
    placed = crowded.join(joined.withColumnRenamed("node", "doc"), "doc", "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component")
    )
    placed = stored(placed, "placed")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("members"), F.count("*").alias("parts")
    )
    split = stored(largest.where("parts > 1").select("bucket", "members", F.col("main.component").alias("main")), "split-buckets")
    block = F.pmod(F.xxhash64("doc"), F.ceil(F.col("members") / BLOCK_DOCS)).alias("block")
    members = placed.join(split, "bucket").select("bucket", block, "doc", "component", (F.col("component") != F.col("main")).alias("outside"))
    members = stored(members.join(sets, "doc"), "parted")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket", "block").agg(F.collect_list(F.struct("doc", "component", "shingles")).alias(name)).drop("block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                link
                for i in range(len(batch))
                for link in block_links(batch.column("outsiders")[i].as_py(), batch.column("everyone")[i].as_py())
            ]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    met = blocks(members.where("outside"), "outsiders").join(blocks(members, "everyone"), "bucket")
    return met.select("outsiders", "everyone").mapInArrow(compare, "a long, b long").distinct()


def block_links(outsiders: list[dict], everyone: list[dict]) -> Iterator[tuple[int, int]]:
    """Similar pairs of one document of each list, in different components."""
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in everyone]
    sizes = np.array([len(s) for s in sets])
    owners, hashes = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    owners, hashes = owners[order], hashes[order]
    components = np.array([row["component"] for row in everyone])
    for row in outsiders:
        own = np.frombuffer(row["shingles"], np.uint64)
        first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        runs = last - first
        places = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        similar = 100 * shared >= SIMILAR_PERCENT * (len(own) + sizes - shared)
        for i in np.flatnonzero(similar & (components != row["component"])):
            yield min(row["doc"], everyone[i]["doc"]), max(row["doc"], everyone[i]["doc"])


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    document it is connected with, itself included) and ``kept`` (whether it
    is that document)."""
    return _grouped(documents, width).drop("digest")


def _grouped(documents: DataFrame, width: int) -> DataFrame:
    """:func:`near_duplicates` with the ``digest`` of each row's shingles."""
    every = stored(sketches(documents, width), "sketches")
    named = every.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(named.groupBy("digest").agg(F.min("doc_id").alias("first_doc")), "copies")
    leaders = named.join(classes.select("digest", F.col("first_doc").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    members = leaders.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"))

    smallest = members.groupBy("bucket").agg(F.min(F.struct("doc", "size")).alias("first"), F.max("doc").alias("last"))
    shared = smallest.where(F.col("first.doc") < F.col("last")).select("bucket", "first")
    crowded = stored(members.join(shared, "bucket"), "buckets")

    wanted = stored(crowded.select("doc").distinct(), "compared-ids")
    sets = stored(shingle_sets(documents, wanted, width), "shingles")
    starred = crowded.where((F.col("doc") != F.col("first.doc")) & _close_in_size("size", "first.size"))
    starred = stored(starred.select(F.col("first.doc").alias("a"), F.col("doc").alias("b")).distinct(), "pairs")
    links = stored(confirmed(starred, sets), "links")
    joined = connected_components(links)

    late_links = stored(links_between_parts(crowded, joined, sets), "links")
    components = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late_links))

    of_class = classes.join(components, F.col("first_doc") == F.col("node"), "left").select(
        F.col("digest").alias("class_digest"), F.coalesce("component", "first_doc").alias("component")
    )
    of_class = stored(of_class, "classes")
    found = every.join(of_class, (F.col("digest") == F.col("class_digest")) & (F.col("n_shingles") > 0), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        "digest",
    )


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``documents``, all columns, with one document of each group of near
    duplicates: the one with the smallest id.  Of rows that share an id (or
    have none) and their shingles, one stays.

    Only rows that may have to go are shuffled with their texts."""
    found = stored(_grouped(documents, width).select("doc_id", "digest", "kept"), "near-duplicates")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    # Whole rows travel as one column, so that their names cannot clash.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc"), "text")
    extra = stored(found.where(~F.col("kept")).select("doc_id").unionByName(repeated).distinct(), "dropped-ids")
    placed = may_be_among(rows, "doc", extra)
    sure = placed.where("NOT _maybe AND doc IS NOT NULL").select("row.*")
    unsure = placed.where("_maybe").select("row", "doc", "text")
    single = unsure.join(extra.select(F.col("doc_id").alias("doc")), "doc", "left_anti").select("row.*")
    if repeated.isEmpty():
        return sure.unionByName(single)

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([xxhash.xxh3_128_digest(shingles(text, width).tobytes()) for text in texts], dtype=object)

    # Rows under a repeated id can differ in text, so each is judged by its own.
    again = repeated.select(F.col("doc_id").alias("again"))
    several = rows.where("doc IS NULL").unionByName(unsure).join(again, F.col("doc").eqNullSafe(F.col("again")), "left_semi")
    several = several.withColumn("digest", digest("text")).dropDuplicates(["doc", "digest"])
    good = found.where("kept").select(F.col("doc_id").alias("good"), F.col("digest").alias("good_digest"))
    several = several.join(good, F.col("doc").eqNullSafe(F.col("good")) & (F.col("digest") == F.col("good_digest")), "left_semi")
    return sure.unionByName(single).unionByName(several.select("row.*"))
