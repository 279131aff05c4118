"""Conversation repair against a search through all edits."""

import hashlib
import itertools
import random
import re

import pytest

from staylake.llm import conversations as repair
from staylake.llm.storage import prepare

SOUND = re.compile("(s?(ua)+)?")


def cheapest(letters: str) -> tuple[int, str]:
    """Tries all edits with at most three insertions in a row."""
    found = []

    def search(at: int, cost: int, audit: str, roles: str, inserted: int) -> None:
        if at == len(letters) and SOUND.fullmatch(roles):
            found.append((cost, audit))
        if inserted < 3:
            for role in "ua":
                search(at, cost + 3, audit + "I", roles + role, inserted + 1)
        if at == len(letters):
            return
        code = repair.LETTERS.index(letters[at])
        search(at + 1, cost + 4, audit + "D", roles, 0)
        if code % 4 < repair.BLANK:
            lasting = 3 * (code % 4 == repair.TRUNCATED)
            search(at + 1, cost + lasting, audit + "K", roles + "suax"[code // 4], 0)
            for role in "ua":
                search(at + 1, cost + 3 + lasting, audit + "R", roles + role, 0)

    search(0, 0, "", "", 0)
    return min(found)


def test_edits_equal_a_full_search():
    draw = random.Random(4)
    sequences = ["".join(draw.choices(repair.LETTERS, k=n)) for n in (1, 1, 2, 2, 3) for _ in range(12)]
    assert repair.repair_letters([*sequences, ""]) == [*map(cheapest, sequences), (0, "")]


def forward(letters: str) -> tuple[int, str]:
    """State by state, with all edits spelled out."""
    best = {0: (0, "")}
    for letter in letters:
        table = repair.letter_edits(repair.LETTERS.index(letter))
        ways = [(c + table[i][j][0], a + table[i][j][1], j) for i, (c, a) in best.items() for j in range(4) if table[i][j][0] < repair.NEVER]
        best = {j: min(w[:2] for w in ways if w[2] == j) for j in {w[2] for w in ways}}
    return min((c + 3 * repair.TURNS_TO_END[j], a + "I" * repair.TURNS_TO_END[j]) for j, (c, a) in best.items())


def test_compressed_passages_equal_the_plain_walk():
    draw = random.Random(9)
    sound = "A" + "EI" * 40
    sequences = [
        "".join(draw.choice(repair.LETTERS) if draw.random() < share else c for c in sound[draw.randrange(3) :])
        for share in (0, 0.05, 0.2, 0.5, 1) for _ in range(40)
    ] + ["E" * 999, "I" * 64, "D" * 7]
    assert repair.repair_letters(sequences) == [forward(s) for s in sequences]


# Made-up chat turns: a null conversation, turn, role and text, repeats, a
# blank, a missing turn, an unknown role, and a column that is not used.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
    (2, None, "user", "Why?"), (2, 4, "assistant", None), (2, 7, "tool", "It is so"), (2, 8, "user", "Why?"),
    (None, 1, None, "Who am I?"), (3, 5, "user", " \t\n"),
]


def test_small_chats(spark):
    prepare(spark)
    turns = spark.createDataFrame([(*r, "x") for r in CHATS], "conv_id long, turn int, role string, text string, letters string")
    got = {r.conv_id: r for r in repair.repair_digests(turns).collect()}
    shown = {k: tuple(r)[1:8] for k, r in got.items()}
    assert shown == {
        1: (0, 0, 1, 0, 1, 4, "KKKD"),
        2: (2, 1, 1, 1, 2, 14, "KDRD"),
        None: (0, 0, 0, 0, 0, 4, "D"),
        3: (0, 1, 0, 0, 0, 4, "D"),
    }
    lines = {1: "system:Be kind.\nuser:Hello!\nassistant:Hello.", 2: "user:Why?\nassistant:It is so", None: "", 3: ""}
    assert {k: r.repaired_sha256 for k, r in got.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in lines.items()}
    table = sorted(repair.repaired_turns(turns).collect(), key=lambda r: (str(r.conv_id), r.position))
    rebuilt = {k: "\n".join(f"{r.role}:{r.text}" for r in rows) for k, rows in itertools.groupby(table, lambda r: r.conv_id)}
    assert rebuilt == {k: v for k, v in lines.items() if v}
    assert repair.repair_digests(turns.limit(0)).collect() == []


@pytest.fixture
def many_tasks(spark):
    """Keeps small shuffles from ending up in one task."""
    prepare(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    prepare(spark)


def test_a_conversation_split_over_tasks(spark, many_tasks):
    turns = spark.range(4_001).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    assert repair.row_letters(turns).count() > 1
    (row,) = repair.repair_digests(turns).collect()
    assert (row.gaps, row.cost, row.audit) == (0, 3, "K" * 4_001 + "I")
    said = [f"{'user' if i % 2 == 0 else 'assistant'}:Turn {i}." for i in range(4_001)]
    assert row.repaired_sha256 == hashlib.sha256("\n".join([*said, "assistant:"]).encode()).hexdigest()
