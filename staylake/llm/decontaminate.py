"""Benchmark decontamination: find test questions and answers inside a corpus.

Every run of 13 consecutive words of a benchmark item becomes one pattern of
an Aho-Corasick automaton, which then reads each normalised text once.  Word
positions map back to character offsets of the original text.

Defined results for odd input: a null or word-free text has no words and is
clean.  Items without words match nothing, an item shorter than the window is
one pattern, and items that share an id count as one.  Items without an id
still mark words, but are not listed.  An empty benchmark leaves every
document clean.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.storage import stored

WINDOW_WORDS = 13
# A document counts as contaminated when at least one word in 20 is part of a
# benchmark passage.
CLEAN_WORDS_PER_HIT = 20
# Words of benchmark text that one automaton holds, in at most about 300 MB.  A larger
# benchmark is searched in several passes, so memory per worker stays bounded.
AUTOMATON_WORDS = 250_000
SECOND_LETTERS = 256
# Letters of all words that no item holds.
OTHER_WORD = "\0\0"

# Lower-case A-Z, keep 0-9, a-z and all non-ASCII bytes, blank the rest.  One
# byte stays one byte, so offsets survive.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def words(text: str | None) -> list[bytes]:
    """Normalised words of ``text``."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def word_offsets(text: str) -> np.ndarray:
    """Start and end (exclusive) of every word, in characters of ``text``."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], np.frombuffer(_FOLD, np.uint8)[raw] != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return characters[edges]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and adjacent ranges (both ends inclusive)."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


class PassageFinder:
    """Aho-Corasick automaton over the word windows of some items.

    Each word of the items is a pair of letters, so a window has two nodes a word.
    First and second letters differ, so no match starts or ends inside a word.  An
    automaton of single letters would have tens of thousands of branches in its
    root, which it searches one by one."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, text in items:
            line = "".join(self.letters.get(w) or self._add_word(w) for w in words(text))
            for i in range(0, max(2, len(line) - 2 * window + 2) if line else 0, 2):
                owners.setdefault(line[i : i + 2 * window], set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton()
        shared: dict[tuple, tuple] = {}
        for key, names in owners.items():
            found = (len(key) // 2, tuple(names))
            self.automaton.add_word(key, shared.setdefault(found, found))
        self.empty = not owners
        if not self.empty:
            self.automaton.make_automaton()

    def _add_word(self, word: bytes) -> str:
        first, second = divmod(len(self.letters), SECOND_LETTERS)
        self.letters[word] = chr(SECOND_LETTERS + 1 + first) + chr(1 + second)
        return self.letters[word]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, disjoint word ranges (both ends inclusive) that
        benchmark passages cover, and the items they come from."""
        found = words(text)
        if self.empty or not found:
            return len(found), [], set()
        line = "".join(map(self.letters.get, found, repeat(OTHER_WORD)))
        matches = [(end // 2, found_here) for end, found_here in self.automaton.iter(line)]
        ranges = merged([(last - size + 1, last) for last, (size, _) in matches])
        return len(found), ranges, {name for _, (_, names) in matches for name in names}


# The automaton that this Python worker used last, by the name of its block, so
# that further tasks need not build it again.
_last_finder: dict[str, PassageFinder] = {}


def _finder(name: str, block: list[tuple], window: int) -> PassageFinder:
    if name not in _last_finder:
        _last_finder.clear()
        _last_finder[name] = PassageFinder(block, window)
    return _last_finder[name]


def _item_blocks(items: DataFrame, item_column: str, text_column: str, window: int) -> Iterator[list[tuple]]:
    """Items in blocks of about :data:`AUTOMATON_WORDS` words.  A longer item is
    cut into pieces that overlap by a window less one word, so none is lost."""
    block: list[tuple] = []
    size = 0
    for item, text in items.select(F.col(item_column).cast("string"), F.col(text_column)).toLocalIterator():
        found = words(text)
        for start in range(0, max(1, len(found) - window + 1), AUTOMATON_WORDS):
            part = found[start : start + AUTOMATON_WORDS + window - 1]
            if block and size + len(part) > AUTOMATON_WORDS:
                yield block
                block, size = [], 0
            block.append((item, b" ".join(part).decode("utf-8", "surrogatepass")))
            size += len(part)
    yield block


def _search(documents: DataFrame, block: list[tuple], window: int, contaminated: bool | None = None) -> DataFrame:
    """One pass over ``documents`` with the automaton of ``block``.

    A pass hands on each row with what was found so far.  With
    ``contaminated`` set it leaves out rows with the other verdict."""
    shared = documents.sparkSession.sparkContext.broadcast(block)
    name = uuid.uuid4().hex
    schema = documents.schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(name, shared.value, window)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts, covered, names, hits = [], [], [], []
            for line, before, known in zip(texts, batch.column("ranges").to_pylist(), batch.column("items").to_pylist()):
                n, ranges, found = finder.scan(line)
                ranges = merged([*((r["first"], r["last"]) for r in before), *ranges])
                counts.append(n)
                hits.append(sum(b - a + 1 for a, b in ranges))
                names.append(sorted({*known, *found}))
                covered.append([{"first": a, "last": b} for a, b in ranges])
            out = pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("text"),
                    pa.array(counts, pa.int64()),
                    pa.array(hits, pa.int64()),
                    pa.array(covered, SPANS),
                    pa.array(names, pa.list_(pa.string())),
                ],
                names=["row", "text", "n_words", "n_hit", "ranges", "items"],
            )
            if contaminated is not None:
                verdict = [is_contaminated(h, n) == contaminated for h, n in zip(hits, counts)]
                out = out.filter(pa.array(verdict, pa.bool_()))
            yield out

    return documents.mapInArrow(scan, schema)


def is_contaminated(hit_words: int, words_in_text: int) -> bool:
    return hit_words > 0 and CLEAN_WORDS_PER_HIT * hit_words >= words_in_text


def search_passages(
    documents: DataFrame,
    items: DataFrame,
    *,
    keep: list[str],
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    contaminated: bool | None = None,
) -> DataFrame:
    """Search every text for passages of the benchmark ``items``.

    Returns one row per document: ``row`` (a struct of the columns in
    ``keep``), ``text``, ``n_words``, ``n_hit`` (words that passages cover),
    ``ranges`` (disjoint covered stretches, first and last word) and
    ``items`` (sorted ids of the items found).  With ``contaminated`` set,
    only documents with that verdict are returned.  Nothing is shuffled, and
    repeated documents are judged one by one.
    """
    frame = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.col(text).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<struct<first:bigint,last:bigint>>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    blocks = _item_blocks(items, item_id, item_text, window)
    block = next(blocks)
    for following in blocks:
        frame = stored(_search(frame, block, window), "benchmark-pass")
        block = following
    return _search(frame, block, window, contaminated)


def remove_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``documents``, all columns, that hold no benchmark passage
    worth one word in :data:`CLEAN_WORDS_PER_HIT`."""
    found = search_passages(documents, items, keep=documents.columns, contaminated=False, **options)
    return found.select("row.*")


def passage_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (end exclusive) in ``text`` of word ranges as
    :func:`search_passages` reports them."""
    offsets = word_offsets(text)
    return [(int(offsets[first][0]), int(offsets[last][1])) for first, last in ranges]


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the number
    and digest of the items found, and the verdict."""

    found = search_passages(documents, items, keep=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * CLEAN_WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
    )
