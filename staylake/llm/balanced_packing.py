"""Packing of tokenised documents into sequences of balanced cost.

A training step ends when its slowest sequence does, so sequences should cost
alike, not just hold equally many tokens.  A document costs a linear share (its
tokens pass the layers' matrices) and a quadratic one (its tokens attend to
each other).  Documents are dealt longest first, each to the sequence that
costs least so far among those with room for it.

Each task packs its own documents in groups of bounded size, so texts are
never shuffled.  The sequences of a group have room for exactly its tokens: as
many full ones as fit, and the rest in lengths that are powers of two, which
need no padding.  A document is cut only if it is longer than a sequence or if
no sequence has room for all of it.

Defined results for odd input: a null or empty text is one piece that holds
only the end token.  Repeated documents are packed once per row.  An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.subwords import encoder, ranks_path

SEQUENCE_TOKENS = 1024
# Ends every document in its sequence.
END_TOKEN = 0
# Tokens that are packed together; four bytes each are kept in memory.
GROUP_TOKENS = 4_000_000
# Cost of a token attending to another, in units of what a token costs by
# itself: a layer of width w does about 12 w² multiplications for each token
# and w for each pair of tokens that attend to each other.
PAIR_COST = 1 / (12 * 1024)

PACKED = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
)


def document_cost(tokens: int) -> float:
    return tokens + PAIR_COST * tokens * tokens


def capacities(tokens: int, size: int) -> list[int]:
    """Lengths of sequences that together hold exactly ``tokens``: full ones
    and powers of two."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1]


def deal(lengths: list[int], rooms: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Places for documents in sequences with ``rooms`` for just their tokens:
    document, start there, length, sequence and offset of every piece."""
    waiting = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapify(waiting)
    # For each number of free tokens, the sequences with so many, by cost.
    by_room: list[list[tuple[float, int]]] = [[] for _ in range(max(rooms, default=0) + 1)]
    for sequence, room in enumerate(rooms):
        by_room[room].append((0.0, sequence))
    cheapest = np.array([sequences[0][0] if sequences else np.inf for sequences in by_room])
    while waiting:
        length, document, start = heappop(waiting)
        length = -length
        fitting = cheapest[length:]
        room = length + int(fitting.argmin()) if len(fitting) else 0
        if not len(fitting) or cheapest[room] == np.inf:
            # No sequence takes all of it: fill the one with most room.
            room = int(np.flatnonzero(cheapest < np.inf)[-1])
        taken = min(length, room)
        cost, sequence = heappop(by_room[room])
        cheapest[room] = by_room[room][0][0] if by_room[room] else np.inf
        yield document, start, taken, sequence, rooms[sequence] - room
        if left := room - taken:
            heappush(by_room[left], (cost + document_cost(taken), sequence))
            cheapest[left] = by_room[left][0][0]
        if taken < length:
            heappush(waiting, (taken - length, document, start + taken))


def pack_balanced(documents: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole documents (``doc_id``, ``text``) and place every token in
    a sequence of at most ``size`` tokens, a power of two.

    Per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (of the whole document, end
    token included), ``sequence_id`` and ``offset`` in that sequence."""
    if size < 1 or size & (size - 1):
        raise ValueError("the sequence length must be a power of two")
    vocabulary = vocabulary or ranks_path()
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = encoder(vocabulary)
        rests: list[tuple[int, int, bytes]] = []  # id, tokens before, ids
        rows, waiting, sequences = [], 0, 0

        def piece(document, before, ids, sequence, offset, rest=0):
            rows.append((document, before, len(ids) // 4, zlib.crc32(ids), before + len(ids) // 4 + rest, sequence, offset))

        def emit(partition: int) -> pa.RecordBatch:
            first = partition << 33
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            columns[5] = pa.array(np.asarray(columns[5]) + first)
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=PACKED)

        def pack_rests() -> None:
            nonlocal waiting, sequences
            rooms = capacities(waiting, size)
            for at, start, length, sequence, offset in deal([len(ids) // 4 for _, _, ids in rests], rooms):
                document, before, ids = rests[at]
                part = ids[4 * start : 4 * (start + length)]
                piece(document, before + start, part, sequences + sequence, offset, len(ids) // 4 - start - length)
            sequences += len(rooms)
            rests.clear()
            waiting = 0

        partition = 0
        for batch in batches:
            for document, text, partition in zip(*(column.to_pylist() for column in batch.columns)):
                ids = subwords.encode_marked(text) + end
                tokens = len(ids) // 4
                whole = tokens // size * size
                for start in range(0, whole, size):
                    piece(document, start, ids[4 * start : 4 * (start + size)], sequences, 0, tokens - start - size)
                    sequences += 1
                if whole < tokens:
                    rests.append((document, whole, ids[4 * whole :]))
                    waiting += tokens - whole
                if waiting >= GROUP_TOKENS:
                    pack_rests()
            if rows:
                yield emit(partition)
        pack_rests()
        if rows:
            yield emit(partition)

    numbered = documents.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id())
    return numbered.mapInArrow(pack, ", ".join(f"{field.name} long" for field in PACKED))
