"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation is empty, or may open with a system turn and then goes
user, assistant, user, assistant to its end.  Each row can be kept, given
another role or deleted, and turns with an empty text can be inserted; the
cheapest edits win.  Blank turns and repeats of an earlier turn are always
deleted.

The search runs over short alphabets, not texts: a row is one letter for its
role's initial and its fault.  Letter sequences are compressed with Re-Pair, so
passages that occur again, within a conversation or in others, become one
symbol.  Each symbol has one table: for every state of the conversation before
and after it, what the cheapest edits cost.  Tables of longer passages are
min-plus products of those of their halves, and instead of the edits they only
remember the state in the middle; the edits of a whole conversation are read
off from the top down.

Turns are ordered in ranges that can split a conversation, so its length does
not matter until its edits, one letter per turn, are put together.

Defined results for odd input: a null role or text counts as one blank, rows
with a null turn come first, rows of one turn are taken in the order of their
roles and of their texts' digests, and rows with a null ``conv_id`` form one
conversation.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# A row's letter: its role's initial and its fault.
INITIALS = "sua"  # any other counts as a fourth
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
LETTERS = "ABCDEFGHIJKLMNOP"

# States: nothing yet, after the system turn, after a user's, after an
# assistant's turn.  What each initial leads to, and the turns that have to be
# inserted before a conversation may end.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
TURNS_TO_END = (0, 2, 1, 0)
STATES = len(STEPS)
NEVER = 1 << 50

# Symbols that are compressed together, and how often a pair must occur to
# become a symbol of its own.
BATCH_SYMBOLS = 500_000
PAIR_USES = 8

REPORT = {"blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string"}


def letter_edits(letter: int) -> list[list[tuple[int, str]]]:
    """For each state before and after a row with this letter: the cheapest
    edits and their cost, insertions before the row included."""
    initial, fault = (INITIALS + "-")[letter // 4], letter % 4
    lasting = TRUNCATED_COST if fault == TRUNCATED else 0
    table = [[(NEVER, "")] * STATES for _ in range(STATES)]
    for before in range(STATES):
        state, inserted = before, 0
        while inserted < STATES:
            edits = [(DELETE_COST, DELETE, state)]
            if fault in (FINE, TRUNCATED):
                if initial in STEPS[state]:
                    edits.append((lasting, KEEP, STEPS[state][initial]))
                edits += [(REROLE_COST + lasting, REROLE, after) for role, after in STEPS[state].items() if role != "s"]
            for cost, edit, after in edits:
                found = inserted * INSERT_COST + cost, INSERT * inserted + edit
                table[before][after] = min(table[before][after], found)
            state, inserted = next(after for role, after in STEPS[state].items() if role != "s"), inserted + 1
    return table


class Grammar:
    """Symbols for passages of letters, each with its table of edits.

    ``cost[x, i, j]`` is the cheapest way through passage ``x`` from state
    ``i`` to state ``j``; ``middle`` is the state between its halves on that
    way.  ``rank[x, i]`` orders the ways that start in ``i`` by their edits'
    letters.  Two such ways never begin alike throughout, as every way ends
    with the edit of a row and its edits determine the state.  So the first
    half alone settles ties."""

    def __init__(self) -> None:
        tables = [letter_edits(letter) for letter in range(len(LETTERS))]
        self.edits = [[[edit for _, edit in row] for row in table] for table in tables]
        self.cost = np.array([[[cost for cost, _ in row] for row in table] for table in tables], np.int64)
        texts = np.array([[[edit if cost < NEVER else "~" for cost, edit in row] for row in table] for table in tables])
        self.rank = texts.argsort(axis=2, kind="stable").argsort(axis=2)
        self.middle = np.zeros_like(self.rank)
        self.halves = np.full((len(LETTERS), 2), -1)
        self.size = len(LETTERS)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New symbols for the passages ``left`` + ``right``."""
        cost = self.cost[left][:, :, :, None] + self.cost[right][:, None, :, :]
        # The cheapest middle state; of equally cheap ones the first in order.
        first = self.rank[left][:, :, :, None]
        middle = (np.minimum(cost, NEVER) * STATES + first).argmin(axis=2)
        row = np.arange(STATES)[None, :, None]
        own, end = np.arange(len(left))[:, None, None], np.arange(STATES)[None, None, :]
        best = np.minimum(cost[own, row, middle, end], NEVER)
        order = np.where(best < NEVER, self.rank[left][own, row, middle] * STATES + self.rank[right][own, middle, end], NEVER)
        fresh = np.arange(self.size, self.size + len(left))
        while len(self.cost) < self.size + len(left):  # room grows by doubling
            for name in ("cost", "rank", "middle", "halves"):
                setattr(self, name, np.concatenate([getattr(self, name)] * 2))
        self.cost[fresh], self.middle[fresh] = best, middle
        self.rank[fresh] = order.argsort(axis=2, kind="stable").argsort(axis=2)
        self.halves[fresh] = np.stack([left, right], axis=1)
        self.size += len(left)
        return fresh

    def solve(self, symbol: int) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of one whole conversation."""
        totals = [(int(self.cost[symbol, 0, end]) + INSERT_COST * TURNS_TO_END[end], int(self.rank[symbol, 0, end]), end) for end in range(STATES)]
        cost, _, end = min(totals)
        audit, waiting = [], [(symbol, 0, end)]
        while waiting:
            passage, before, after = waiting.pop()
            if passage < len(LETTERS):
                audit.append(self.edits[passage][before][after])
            else:
                left, right = self.halves[passage].tolist()
                middle = int(self.middle[passage, before, after])
                waiting += [(right, middle, after), (left, before, middle)]
        return cost, "".join(audit) + INSERT * TURNS_TO_END[end]


def _join_pairs(symbols: np.ndarray, firsts: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Put ``fresh`` in place of the pairs that begin at ``firsts``."""
    symbols = symbols.copy()
    symbols[firsts] = fresh
    return np.delete(symbols, firsts + 1)


def compress(grammar: Grammar, sequences: list[np.ndarray]) -> list[int]:
    """One symbol for each non-empty sequence of letters."""
    # Sequences lie one behind the other, each behind a -1.
    symbols = np.concatenate([part for s in sequences for part in ([-1], s)]).astype(np.int64)
    while True:  # Re-Pair: the most frequent pair becomes a symbol
        codes = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * grammar.size + symbols[1:], -1)
        pairs, uses = np.unique(codes[codes >= 0], return_counts=True)
        if not len(uses) or uses.max() < PAIR_USES:
            break
        pair = pairs[uses.argmax()]
        firsts = np.flatnonzero(codes == pair)
        if pair // grammar.size == pair % grammar.size:
            # In a run of one symbol, pairs begin at every other place.
            starts = np.flatnonzero(np.diff(firsts, prepend=-2) > 1)
            place = np.arange(len(firsts)) - np.repeat(starts, np.diff(np.append(starts, len(firsts))))
            firsts = firsts[place % 2 == 0]
        fresh = grammar.add(np.array([pair // grammar.size]), np.array([pair % grammar.size]))
        symbols = _join_pairs(symbols, firsts, np.repeat(fresh, len(firsts)))
    while len(symbols) > 2 * len(sequences):  # then neighbours, level by level
        place = np.arange(len(symbols))
        place -= np.maximum.accumulate(np.where(symbols < 0, place, 0))
        firsts = np.flatnonzero((place[:-1] % 2 == 1) & (symbols[1:] >= 0))
        pairs, at = np.unique(symbols[firsts] * grammar.size + symbols[firsts + 1], return_inverse=True)
        fresh = grammar.add(pairs // grammar.size, pairs % grammar.size)
        symbols = _join_pairs(symbols, firsts, fresh[at])
    return symbols[1::2].tolist()


def repair_letters(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits for each sequence of row letters."""
    distinct = sorted(set(sequences) - {""})
    if not distinct:
        return [(0, "")] * len(sequences)
    grammar = Grammar()
    coded = [np.frombuffer(s.encode(), np.uint8) - ord(LETTERS[0]) for s in distinct]
    found = {s: grammar.solve(symbol) for s, symbol in zip(distinct, compress(grammar, coded))}
    return [found.get(s, (0, "")) for s in sequences]


def faults(letters: str) -> tuple[int, int, int, int]:
    """Blank, duplicate and truncated rows, and neighbours whose roles must
    not follow each other."""
    codes = np.frombuffer(letters.encode(), np.uint8) - ord(LETTERS[0])
    counts = np.bincount(codes % 4, minlength=4)
    roles = codes // 4
    legal = np.isin(roles[:-1] * 4 + roles[1:], [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")])
    return int(counts[BLANK]), int(counts[DUPLICATE]), int(counts[TRUNCATED]), int((~legal).sum())


def _ordered(turns: DataFrame, *more: str) -> DataFrame:
    """Rows without nulls in role and text, with the digest of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    role = F.coalesce(F.col("role").cast("string"), F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.sha2("text", 256))).select("conv_id", "turn", "role", "digest", *more)


def _letter(role: Column, text: Column) -> Column:
    """A row's letter as a number, repeats not yet told apart."""
    first = F.substring(role, 1, 1)
    initial = F.when(first == INITIALS[0], 0).when(first == INITIALS[1], 1).when(first == INITIALS[2], 2).otherwise(3)
    said = F.rtrim(text, F.lit(BLANKS))
    fault = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    return (initial * 4 + fault).cast("int")


def row_letters(turns: DataFrame) -> DataFrame:
    """The letters of each conversation's rows in order, in parts: ``conv_id``,
    ``part``, ``letters``, and the first, last and number of turns in it."""
    rows = _ordered(turns, _letter(F.col("role"), F.col("text")).alias("letter"))
    rows = stored(rows, "turn-letters")
    # A mark sorts right before the first row with its role and text.  So the
    # rows need not meet their repeats to tell which came first.
    key = ["conv_id", "role", "digest"]
    marks = rows.groupBy(*key).agg(F.min(F.struct("turn")).alias("first")).select("conv_id", "first.turn", "role", "digest", F.lit(-1).alias("letter"))
    order = ["conv_id", "turn", "role", "digest"]
    lined_up = rows.unionByName(marks).repartitionByRange(*order).sortWithinPartitions(*order, "letter")
    kind = rows.schema["conv_id"].dataType.simpleString()
    layout = f"conv_id {kind}, part long, letters string, first long, last long, turns long"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, letters, turns, marked = None, 0, [], [], False

        def done() -> pa.RecordBatch:
            row = conversation, part, "".join(letters), min(turns, default=None), max(turns, default=None), len(turns)
            types = key, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()
            names = ["conv_id", "part", "letters", "first", "last", "turns"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for batch in batches:
            key = batch.schema.field("conv_id").type
            for conv_id, turn, letter, partition in zip(*(column.to_pylist() for column in batch.columns)):
                if letters and conv_id != conversation:
                    yield done()
                    letters, turns = [], []
                conversation, part = conv_id, partition
                if letter < 0:
                    marked = True
                    continue
                repeated = letter % 4 != BLANK and not marked
                letters.append(LETTERS[letter - letter % 4 + DUPLICATE if repeated else letter])
                marked = False
                if turn is not None and turn not in turns[-1:]:
                    turns.append(turn)
        if letters:
            yield done()

    return lined_up.select("conv_id", "turn", "letter", F.spark_partition_id().cast("long").alias("partition")).mapInArrow(join, layout)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``gaps`` in its turn numbers, its faults, and the ``cost`` and
    ``audit`` (one letter for each edit) of the cheapest repair."""
    part = F.struct("part", "letters", "first", "last", "turns")
    parts = row_letters(turns).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    # A turn whose rows lie in two parts is counted in both.
    numbered = F.filter("parts", lambda p: p["turns"] > 0)
    shared = F.aggregate(
        numbered,
        F.struct(F.lit(None).cast("long").alias("last"), F.lit(0).cast("long").alias("turns")),
        lambda so_far, p: F.struct(
            p["last"].alias("last"),
            (so_far["turns"] + p["turns"] - F.coalesce(so_far["last"] == p["first"], F.lit(False)).cast("long")).alias("turns"),
        ),
    )
    gaps = F.array_max(F.transform("parts", lambda p: p["last"])) - F.array_min(F.transform("parts", lambda p: p["first"])) + 1 - shared["turns"]
    whole = parts.select("conv_id", F.coalesce(gaps, F.lit(0)).alias("gaps"), F.array_join(F.transform("parts", lambda p: p["letters"]), "").alias("letters"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            letters = batch.column("letters").to_pylist()
            rows = [(*faults(s), cost, audit) for s, (cost, audit) in zip(letters, repair_letters(letters))]
            types = [pa.string() if kind == "string" else pa.int64() for kind in REPORT.values()]
            found = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *found], names=["conv_id", "gaps", *REPORT])

        held, symbols = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                symbols += sum(map(len, batch.column("letters").to_pylist()))
            if symbols >= BATCH_SYMBOLS:
                yield solved(held)
                held, symbols = [], 0
        if held:
            yield solved(held)

    layout = ", ".join(f"{name} {kind}" for name, kind in REPORT.items())
    return whole.mapInArrow(repair, f"conv_id {kind}, gaps long, {layout}")


class Repair:
    """Applies the edits of one conversation to its rows, as they come."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, 0

    def turns(self, role: str, text: str) -> list[tuple[str, str]]:
        """The repaired turns that the next row gives, with those inserted
        before it and, behind the last row, after it."""
        out, edited = [], False
        while self.at < len(self.audit) and not (edited and self.audit[self.at] != INSERT):
            edit = self.audit[self.at]
            self.at += 1
            edited |= edit != INSERT
            if edit == KEEP:
                self.state = STEPS[self.state][role[0]]
                out.append((role, text))
            elif edit != DELETE:
                given, self.state = ("user", 2) if "u" in STEPS[self.state] else ("assistant", 3)
                out.append((given, text if edit == REROLE else ""))
        return out


def _in_order(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Each conversation's report, followed by its rows in order."""
    rows = _ordered(turns, "text", F.lit(1).alias("kind"))
    heads = reports.select("conv_id", F.lit(0).alias("kind"), F.struct(*[c for c in reports.columns if c != "conv_id"]).alias("report"))
    both = rows.unionByName(heads, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").drop("digest")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role``
    and ``text`` of every turn."""
    return _read_repaired(turns, digests=False)


def repair_digests(turns: DataFrame) -> DataFrame:
    """:func:`repair_report` with ``repaired_sha256``, the digest of the
    repaired turns as ``role:text`` lines.

    Such a digest can only be taken in order, so a conversation's texts stream
    through one task; it holds one batch of them at a time."""
    return _read_repaired(turns, digests=True)


def _read_repaired(turns: DataFrame, digests: bool) -> DataFrame:
    reports = repair_report(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = reports.columns[1:]
    names = ["conv_id", *fields, "repaired_sha256"] if digests else ["conv_id", "position", "role", "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, report, repair, digest, position = None, None, None, None, 0
        rows: list[tuple] = []

        def add(lines: list[tuple[str, str]]) -> None:
            nonlocal position
            for role, text in lines:
                if digests:
                    digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                else:
                    rows.append((conversation, position, role, text))
                position += 1

        def close() -> None:
            if report is not None and digests:
                rows.append((conversation, *(report[f] for f in fields), digest.hexdigest()))

        def emit() -> pa.RecordBatch:
            plain = [pa.string() if name in ("audit", "role", "text", "repaired_sha256") else pa.int64() for name in names[1:]]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [key, *plain])], names=names)
            rows.clear()
            return batch

        for batch in batches:
            key = batch.schema.field("conv_id").type
            for conv_id, role, text, head in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "report"))):
                if head is not None:
                    close()
                    conversation, report, digest, position = conv_id, head, hashlib.sha256(), 0
                    repair = Repair(head["audit"])
                else:
                    add(repair.turns(role, text))
            if rows:
                yield emit()
        close()
        if rows:
            yield emit()

    types = [reports.schema[f].dataType.simpleString() for f in fields] + ["string"] if digests else ["long", "string", "string"]
    layout = ", ".join(f"{name} {of}" for name, of in zip(names, [kind, *types]))
    return _in_order(turns, reports).select("conv_id", "role", "text", "report").mapInArrow(read, layout)
