"""Similar vectors share a filter, and filters stay as full, at every table size."""

import numpy as np
import pytest

from staylake.llm.embedding_dedup import SIMILAR, block_products, codebooks, codewords_for, decode, filter_threshold


@pytest.mark.parametrize("vectors", [100, 50_000, 10_000_000])
@pytest.mark.parametrize("width", [2, 6, 12, 64, 384])
def test_similar_vectors_meet(vectors, width):
    random = np.random.default_rng(vectors + width)
    left, turn = random.standard_normal((2, 200, width))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    turn -= (left * turn).sum(axis=1, keepdims=True) * left
    turn /= np.linalg.norm(turn, axis=1, keepdims=True)
    right = SIMILAR * left + np.sqrt(1 - SIMILAR**2) * turn

    codewords = codewords_for(vectors)
    books = codebooks(width, codewords)
    threshold = filter_threshold(books, width)
    found = [[set(decode([p[i] for p in products], threshold)) for i in range(200)] for products in (block_products(v, books) for v in (left, right))]
    assert sum(bool(a & b) for a, b in zip(*found)) >= 198
    if width > 12:
        held = np.mean([len(codes) for codes in found[0]]) * vectors / codewords ** len(books)
        assert held < 40
