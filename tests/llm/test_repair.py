"""Repair of conversations against a search over all edits. All turns here are made up for the test."""

import heapq
import random
import re
from itertools import product

from skyledger.llm import repair
from skyledger.llm.repair import cheapest_edits, repair_conversations, repair_report

COLUMNS = "conv_id long, turn long, role string, text string, place string, fault int"


def search(turns):
    """Least (cost, letters) by trying edits in order of cost."""
    paths = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(paths)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        new = {role for role in "ua" if re.fullmatch("s?(ua)*u?", roles + role)}
        ways = [(2, "I", 0, role) for role in new if not letters.endswith("II")]
        if at < len(turns):
            turn = turns[at]
            ways.append((3, "D", 1, ""))
            if turn != "x":
                ways += [(2 + turn.isupper(), "R", 1, role) for role in new]
                if re.fullmatch("s?(ua)*u?", roles + turn.lower()):
                    ways.append((turn.isupper(), "K", 1, turn.lower()))
        for price, letter, step, role in ways:
            heapq.heappush(paths, (cost + price, letters + letter, at + step, roles + role))


def test_edits_equal_those_of_a_full_search(monkeypatch):
    rng = random.Random(2)
    cases = ["".join(t) for n in range(3) for t in product("suaoSUAOx", repeat=n)]
    cases += ["".join(rng.choices("suaoSUAOxua", k=rng.randint(3, 6))) for _ in range(200)]
    expected = {turns: search(turns) for turns in cases}
    for block in (256, 1, 2):
        monkeypatch.setattr(repair, "BLOCK", block)
        for turns in cases:
            cost, letters = cheapest_edits(turns)
            assert (cost, "".join(letters)) == expected[turns]


def test_repaired_rows(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x", 1), (1, 2, "user", "Hello.", "x", 1), (1, 2, "user", "Hello.", "x", 1), (1, 5, "assistant", "Hi!", "x", 1),
        (2, None, "user", "No answer.", None, None), (3, 1, None, None, None, None), (4, 7, "assistant", "cut", None, None),
        (4, 8, "tool", "Result.", None, None), (None, 0, "user", "Who?", None, None), (None, 1, "assistant", "Me.", None, None),
    ]
    turns = spark.createDataFrame(rows, COLUMNS)
    found = sorted(map(tuple, repair_conversations(turns).collect()), key=str)
    assert found == sorted([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (2, 0, "user", "No answer."), (2, 1, "assistant", ""),
        (4, 0, "user", "cut"), (4, 1, "assistant", "Result."), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ], key=str)
    report = {row["conv_id"]: tuple(row)[1:8] for row in repair_report(turns).collect()}
    assert report == {
        1: (3, 0, 1, 0, 1, 3, "KKDK"), 2: (0, 0, 0, 0, 0, 2, "KI"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 1, 1, 5, "RR"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repair_report(turns.limit(0)).isEmpty() and repair_conversations(turns.limit(0)).isEmpty()


def test_long_conversation(spark):
    turns = spark.range(9_999).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "id || '.' AS text")
    assert repair_conversations(turns).count() == 10_000
