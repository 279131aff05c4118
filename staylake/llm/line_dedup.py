"""Exact line deduplication with an index of sorted runs.

The index remembers which document holds a line first.  It is a set of runs:
tables of line hashes, sorted by hash, each with the smallest document id.
Every new batch of documents is anti-joined with the runs; the lines not found
become a new run on the lowest level.  When a level has gathered
:data:`RUNS_PER_LEVEL` runs, they are merged into one on the next level, so a
batch always meets few runs however many came before.

A line's key is the line without blanks at both ends and with A-Z in lower
case.  Lines whose key has fewer than :data:`SHORTEST_KEY` characters are
never dropped.

Defined results for odd input: a null or empty text is one empty line.  All
lines of the first document that holds them stay, repeats included.  Rows
that share a document id count as one document.  Rows without an id come
back unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.storage import stored

SHORTEST_KEY = 10
RUNS_PER_LEVEL = 3
# Batches in which a whole table is fed to a new index.
BATCHES = 4

BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The text by which lines are compared."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() changes only A-Z in pure ASCII text, and is much faster there.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hashed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``position`` and 128-bit ``key`` of every line
    that may be dropped.  Rows that share an id and differ in text are versions
    of one document."""
    lines = (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
        .select("doc_id", "version", "position", line_key(F.col("line")).alias("line"))
    )
    return lines.where(F.char_length("line") >= SHORTEST_KEY).select("doc_id", "version", "position", F.unhex(F.md5("line")).alias("key"))


class LineIndex:
    """First holders of all lines seen so far.

    Batches must come in ascending order of document id."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> Iterator[DataFrame]:
        return (run for level in self.levels for run in level)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of :func:`hashed_lines`."""
        fresh = lines.groupBy("key").agg(F.min("doc_id").alias("holder"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), "key", "left_anti")
        self._place(fresh, 0)

    def _place(self, rows: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(rows.sortWithinPartitions("key"), f"line-run-{level}"))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            gathered, self.levels[level] = self.levels[level], []
            # Keys of different runs are distinct, so a merge is a union.
            self._place(reduce(DataFrame.unionByName, gathered).repartitionByRange("key"), level + 1)

    def holders(self) -> DataFrame:
        """``key`` and ``holder`` of every line."""
        return reduce(DataFrame.unionByName, self.runs())


def repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id``, ``version`` and ``dropped``, the positions of its lines that
    an earlier document holds already; only documents with such lines."""
    lines = stored(hashed_lines(documents), "lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or []
    index = LineIndex()
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        batch = lines
        batch = batch if low is None else batch.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        index.add(batch)
    late = lines.join(index.holders().hint("merge"), "key").where(F.col("doc_id") != F.col("holder"))
    return late.groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped"))


def _with_kept_lines(documents: DataFrame, batches: int) -> DataFrame:
    """``row`` (all columns of ``documents`` but the text), the number of lines
    and of those dropped, and the ``kept`` text, null where the text was."""
    late = repeated_lines(documents, batches).withColumnsRenamed({"doc_id": "late_id", "version": "late_version"})
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(
        F.struct(*others).alias("row"), F.xxhash64("text").alias("version"), F.col("text").isNull().alias("missing"), text_lines(F.col("text")).alias("lines")
    )
    joined = rows.join(late, (F.col("row.doc_id") == F.col("late_id")) & (F.col("version") == F.col("late_version")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda i: F.get(F.col("lines"), i))
    )
    return joined.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(~F.col("missing"), F.array_join(kept, "\n")).alias("kept"),
    )


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``documents``, all columns, without the lines that a document with a
    smaller id holds already, and without documents that had no other lines.
    ``n_chars``, if there, is counted anew where lines went."""
    changed = _with_kept_lines(documents, batches)
    changed = changed.where((F.col("n_dropped") == 0) | (F.btrim("kept", F.lit(BLANKS)) != ""))

    def column(name: str):
        if name == "text":
            return F.col("kept")
        if name == "n_chars":
            return F.when(F.col("n_dropped") > 0, F.char_length("kept")).otherwise(F.col("row.n_chars"))
        return F.col(f"row.`{name}`")

    return changed.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in documents.schema])


def line_report(documents: DataFrame) -> DataFrame:
    """Per document: its lines, those dropped, and a digest of what is left."""
    return _with_kept_lines(documents.select("doc_id", "text"), BATCHES).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
