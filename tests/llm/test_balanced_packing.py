"""Cost-balanced packing: exact round trips, and costs against a plain deal."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylake.llm import balanced_packing as packing
from staylake.llm import jobs
from staylake.llm.storage import prepare

# Made-up rows: nulls, an empty text, a repeated row and a very long text.
ODD = [(1, None, "a"), (2, "", "b"), (3, "Twice.", "c"), (3, "Twice.", "c"), (None, "No id.", None), (5, "long words " * 20_000, "d")]


def check_sequences(rows: list, size: int) -> None:
    """Pieces lie one behind the other, in sequences that need no padding."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size and end & (end - 1) == 0


def check_documents(texts: dict, rows: list) -> None:
    """Every id of every text lies in exactly one piece."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for document, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[document], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)


def test_whole_table(spark, sf001):
    rows = jobs.cost_balanced_sequences(spark, sf001).collect()
    check_sequences(rows, 1024)
    check_documents({r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}, rows)


def test_odd_rows(spark):
    prepare(spark)
    table = spark.createDataFrame(ODD, "doc_id long, text string, length string")
    rows = packing.pack_balanced(table, size=64).collect()
    check_sequences(rows, 64)
    check_documents({d: t for d, t, _ in ODD if d != 3}, [r for r in rows if r.doc_id != 3])
    assert sum(r.length for r in rows if r.doc_id == 3) == 2 * next(r.doc_tokens for r in rows if r.doc_id == 3)
    assert packing.pack_balanced(table.limit(0)).collect() == []
    with pytest.raises(ValueError):
        packing.pack_balanced(table, size=1000)


def test_costs_are_closer_than_in_a_plain_deal():
    lengths = np.random.default_rng(1).integers(1, 400, 5_000).tolist()
    rooms = packing.capacities(sum(lengths), 1024)
    costs = np.zeros(len(rooms))
    for _, _, length, sequence, _ in packing.deal(lengths, rooms):
        costs[sequence] += packing.document_cost(length)
    plain, at = np.zeros(len(rooms) + 1), 0
    for length in lengths:  # one after the other, cut where a sequence ends
        while length:
            taken = min(length, 1024 - at % 1024)
            plain[at // 1024] += packing.document_cost(taken)
            at, length = at + taken, length - taken
    full = sum(lengths) // 1024
    assert costs[:full].std() < plain[:full].std() / 4
    assert costs[:full].max() <= plain[:full].max()
