"""The exact corpus jobs against plain Python versions, over whole tables."""

import pandas as pd
import pytest
import brute

from staylake.llm import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def texts(folder, name="documents", key="doc_id"):
    table = pd.read_parquet(f"{folder}/{name}.parquet")
    return [(int(k), None if t is None or t != t else t) for k, t in zip(table[key], table["text"])]


def test_contamination(spark, folder):
    expected = brute.contamination(texts(folder), texts(folder, "benchmark", "item_id"))
    got = jobs.benchmark_contamination(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        words, hit, items = expected[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items) == (words, hit, len(items))
        assert r.items_sha256 == brute.sha256(",".join(items))
        assert r.contaminated == (hit > 0 and 20 * hit >= words)


def test_near_duplicates(spark, folder):
    expected = brute.near_duplicates(texts(folder), 2)
    got = jobs.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_lines(spark, folder):
    expected = brute.repeated_lines(texts(folder))
    got = jobs.repeated_lines(spark, folder).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == {
        doc: (n, dropped, brute.sha256(kept)) for doc, (n, dropped, kept) in expected.items()
    }
