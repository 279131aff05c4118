"""Best-fit packing of tokenised documents into training sequences.

Each group of pieces is packed best-fit on its own, longest piece first.  Groups
hold a bounded number of pieces, so no task ever sees all of them.  Best-fit leaves
at most one sequence of a group half empty or more, and two sequences can only be
joined if one of them is.  So these few meet again, with as many of the emptiest
others, and are joined wherever they fit.

Defined results for odd input: a null or empty text is one piece holding only
the end token.  Repeated documents are packed once per row.  An empty table
gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.storage import stored
from staylake.llm.subwords import encoder, ranks_path

SEQUENCE_TOKENS = 2048
# Ends every document in its sequence.
END_TOKEN = 0
# Pieces that one task packs together.
GROUP_PIECES = 50_000

PIECES = 50_000

# Another level is packed only if the last one left at most this share of its
# items underfull; beyond it, the rest cannot be joined (say, when all are
# just over half a sequence).
WORTH_ANOTHER_LEVEL = 0.98

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut(ids: bytes, size: int) -> Iterator[tuple[int, bytes]]:
    """Start and ids of each piece of one document; only the first piece of a
    document longer than ``size`` may be shorter than that."""
    total = len(ids) // 4
    start = 0
    end = total % size or min(size, total)
    while start < total:
        yield start, ids[4 * start : 4 * end]
        start, end = end, end + size


def tokenise(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, with their token
    ``ids`` as little-endian unsigned 32-bit integers."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = encoder(vocabulary)
        for batch in batches:
            rows = [
                (doc, number, start, len(ids) // 4, ids)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for number, (start, ids) in enumerate(cut(subwords.encode_marked(text) + end, size))
            ]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids"]
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each length its bin number and its offset."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: dict[int, list[int]] = {}  # free tokens -> bins
    free: list[int] = []  # sorted keys of open_bins
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        at = bisect_left(free, need)
        if at < len(free):
            room = free[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], free[at]
        else:
            room, chosen, made = size, made, made + 1
        bins[i], offsets[i] = chosen, size - room
        if left := room - need:
            if left not in open_bins:
                open_bins[left] = []
                insort(free, left)
            open_bins[left].append(chosen)
    return bins, offsets


def _pack_groups(items: DataFrame, size: int) -> DataFrame:
    """Best-fit within each ``group``; a bin takes the id of its first item."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=[False, True], kind="stable")
        bins, offsets = best_fit(group["length"].to_numpy(), size)
        first = pd.Series(group["item"].to_numpy()).groupby(bins).first()
        filled = np.bincount(bins, group["length"].to_numpy()).astype("int64")
        return pd.DataFrame({"item": group["item"], "bin": first.to_numpy()[bins], "shift": offsets, "filled": filled[bins]})

    return items.groupBy("group").applyInPandas(pack, "item long, bin long, shift long, filled long")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a ``length`` of 1 to ``size``; its other columns stay."""
    numbered = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    whole = numbered.where(F.col("length") == size)
    open_items = numbered.where(F.col("length") < size).select("item", "length")
    groups = -(-open_items.count() // group_pieces)
    places = None
    if groups:
        group = F.pmod(F.xxhash64("item"), F.lit(groups))
        packed = stored(_pack_groups(open_items.withColumn("group", group), size), "bins")
        places = packed.select("item", "bin", F.col("shift").alias("offset"))
        bins = packed.where(F.col("item") == F.col("bin")).select("item", F.col("filled").alias("length"))
        half_empty = bins.where(2 * F.col("length") <= size)
        if groups > 1 and (number := half_empty.count()):
            partners = bins.where(2 * F.col("length") > size).orderBy("length", "item").limit(number)
            joined = _pack_groups(half_empty.unionByName(partners).withColumn("group", F.lit(0)), size)
            # Pieces follow the bin they lie in to its new place.
            moved = stored(joined.select(F.col("item").alias("bin"), F.col("bin").alias("outer"), "shift"), "joined")
            places = places.join(moved, "bin", "left").select(
                "item", F.coalesce("outer", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
            )
    alone = whole.select(*pieces.columns, F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if places is None:
        return alone
    shared = numbered.join(places, "item").select(*pieces.columns, F.col("bin").alias("sequence_id"), "offset")
    return alone.unionByName(shared)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents (columns ``doc_id`` and ``text``).

    The pieces carry their token ``ids``: those of one ``sequence_id``, in order of
    ``offset``, are a training sequence."""
    pieces = tokenise(documents, vocabulary or ranks_path(), size)
    # Taken before packing: who needs only the checksum need not shuffle the tokens.
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")), size)
