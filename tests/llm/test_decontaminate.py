"""Benchmark passages, searched with automata of any size."""

import random

import pytest

from staylake.llm import decontaminate
from staylake.llm.storage import prepare


@pytest.mark.parametrize("limit", [7, 40, 250_000])
def test_blocks_lose_no_passage(spark, monkeypatch, limit):
    # Made-up items over few words, so that windows repeat and overlap; one item
    # is longer than a block, others are shorter than a window or hold no word.
    prepare(spark)
    draw = random.Random(5)
    words = ["ab", "b", "Ça", "7", "abb", "a", "日本"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    items = [("long", text(90)), ("short", text(3)), ("none", "?!"), ("null", None), (None, text(15)), *((f"i{i}", text(14)) for i in range(4))]
    whole = items[0][1]
    documents = [(0, whole), (1, f"before {whole[20:150]} after"), (2, None), (3, "..."), (4, items[4][1] + " more"), *((i, text(60)) for i in range(5, 30))]
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", limit)
    found = decontaminate.search_passages(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), keep=["doc_id"], window=5
    ).collect()
    single = decontaminate.PassageFinder(items, 5)
    for row in found:
        n, ranges, names = single.scan(row.text)
        assert (row.n_words, [tuple(r) for r in row.ranges], row["items"]) == (n, ranges, sorted(names))
        assert (n, sum(b - a + 1 for a, b in ranges), names) == plain(row.text, items, 5)
    assert next(r for r in found if r.row.doc_id == 0).n_hit == 90


def plain(text: str | None, items: list, window: int) -> tuple:
    """Every window tried at every place."""
    own, hit, names = decontaminate.words(text), set(), set()
    for item, passage in items:
        theirs = decontaminate.words(passage)
        for i in range(max(1, len(theirs) - window + 1) if theirs else 0):
            part = theirs[i : i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    names.update([item] if item else [])
    return len(own), len(hit), names
