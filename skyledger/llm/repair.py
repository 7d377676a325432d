"""Repair conversations whose turns are damaged or out of order, with as few edits as possible.

A well-formed conversation has an optional system turn, then user and assistant turns that
alternate and end with the assistant. Each given turn is kept, gets another role or is
deleted; empty turns may be inserted anywhere. Every edit has a letter and a cost, and the
repair is the cheapest one; of equally cheap ones, that whose letters come first as text.

Both conditions are one whole number: its high digits are the cost, below them stands one
digit for each turn that says which letters the turn got. Places after the last turn read
so far are zero. So the search is a shortest path with ordinary numbers as lengths. After
``BLOCK`` turns the numbers start anew, from the order of the few paths that are left, so
long conversations need time in proportion to their length.

Only one letter per turn is gathered for the search. Texts stay where Spark keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit. Keeping or renaming a turn whose text is cut off costs one more.
KEEP, INSERT, RENAME, DELETE, CUT_OFF = 0, 2, 2, 3, 1
#: Turns after which path lengths start anew.
BLOCK = 256

#: Space, tab, line feed, vertical tab, form feed and carriage return.
_SPACES = " \t\n\v\f\r"
_NAMES = {"u": "user", "a": "assistant"}
#: What may follow the turn read last; the empty text is the beginning.
_FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Letters of a turn, the insertions before it included, in order. The first and those of I alone can only end a conversation.
_LETTERS = sorted(["", "I", "II", *("I" * n + edit for n, edit in product(range(3), "DKR"))])
_BITS = 4


def _steps(turn: str) -> list[tuple[str, str, int, int]]:
    """Ways to get past a turn: last role before and after, cost and number of the letters.

    ``turn`` is the first letter of its role, in upper case if its text is cut off, ``x`` if it must
    be deleted, and the empty text for the end of the conversation.
    """
    best: dict[tuple[str, str], tuple[int, int]] = {}
    for before in _FOLLOWING:
        last = before
        for inserted in range(3):
            spoken = turn.lower()
            ways = [("D", last, DELETE)] if turn else [("", "end", 0)] if last in ("", "a") else []
            if turn and turn != "x":
                extra = CUT_OFF * turn.isupper()
                ways.append(("R", _FOLLOWING[last][-1], RENAME + extra))
                ways += [("K", spoken, KEEP + extra)] if spoken in _FOLLOWING[last] else []
            for edit, after, cost in ways:
                way = (cost + INSERT * inserted, _LETTERS.index("I" * inserted + edit))
                best[before, after] = min(way, best.get((before, after), way))
            last = _FOLLOWING[last][-1]
    return [(before, after, cost, letters) for (before, after), (cost, letters) in best.items()]


_STEPS = {turn: _steps(turn) for turn in ["", *"suaoSUAOx"]}


def cheapest_edits(turns: str) -> tuple[int, list[str]]:
    """Cost of the repair, and the letters of each turn and of the end.

    ``turns`` has a letter for each turn: ``s``, ``u`` and ``a`` for the roles, ``o`` for any
    other role, in upper case if the text is cut off, or ``x`` if the turn must be deleted.
    """
    reached, blocks, ends = {"": 0}, [], [*turns, ""]
    for first in range(0, len(ends), BLOCK):
        block = ends[first : first + BLOCK]
        high = _BITS * (len(block) + 1)
        # The digit above the first turn's is the place of the path in the order of all paths so far.
        order = sorted(reached, key=lambda last: reached[last] & ((1 << _BITS * (BLOCK + 1)) - 1))
        cost = {last: reached[last] >> _BITS * (BLOCK + 1) for last in reached}
        paths = {last: (cost[last] << high) + (place << high - _BITS) for place, last in enumerate(order)}
        for digit, turn in enumerate(block, 2):
            longer: dict[str, int] = {}
            for before, after, price, letters in _STEPS[turn]:
                if before in paths:
                    length = paths[before] + (price << high) + (letters << high - _BITS * digit)
                    longer[after] = min(length, longer.get(after, length))
            paths = longer
        blocks.append((order, paths, high))
        reached = {last: length << _BITS * (BLOCK - len(block)) for last, length in paths.items()}
    last, letters = "end", []
    for order, paths, high in reversed(blocks):
        digits = [(paths[last] >> shift) & 15 for shift in range(0, high, _BITS)]
        letters += [_LETTERS[digit] for digit in digits[:-1]]
        last = order[digits[-1]]
    return reached["end"] >> _BITS * (BLOCK + 1), letters[::-1]


def repaired_order(turns: str, letters: list[str]) -> list[dict[str, object]]:
    """Turns after the repair: place of the given turn (from 1, None if inserted) and its new role (None if kept)."""
    out, last = [], ""
    for place, (turn, edits) in enumerate(zip([*turns, ""], letters), 1):
        for edit in edits:
            if edit != "D":
                last = turn.lower() if edit == "K" else _FOLLOWING[last][-1]
                out.append({"place": None if edit == "I" else place, "role": None if edit == "K" else _NAMES[last]})
    return out


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [cheapest_edits(turns) for turns in batch["turns"]]
        yield batch.assign(
            cost=[cost for cost, _ in found],
            audit=["".join(letters) for _, letters in found],
            repaired=[repaired_order(turns, letters) for turns, (_, letters) in zip(batch["turns"], found)],
        ).drop(columns="turns")


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 1 (place) and name the first fault of each.

    Turns are in order of turn, NULL first, then of role and text. fault is ``blank`` (white
    space only), ``duplicate`` (role and text occur earlier), ``truncated`` (doesn't end with
    one of ``.!?``) or NULL. new_turn tells whether turn has a number not seen before, illegal
    whether the role may not follow the one before. NULL roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversation = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    letter, written = F.left("role", F.lit(1)), F.rtrim("text", F.lit(_SPACES))
    before = F.lag(letter).over(conversation)
    placed = rows.select(
        "*",
        F.row_number().over(conversation).alias("place"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(conversation))).alias("new_turn"),
        F.coalesce(~F.concat(before, letter).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    fault = F.when(written == "", "blank").when(copies > 1, "duplicate").when(~F.right(written, F.lit(1)).isin(*".!?"), "truncated")
    return placed.withColumn("fault", fault)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation of ``find_faults``: counts of faults, cost, audit (letters of all edits) and repaired.

    audit has K for a turn kept, R for one with a new role, D for one deleted and I for one
    inserted; repaired lists the turns that result, as ``repaired_order`` does.
    """
    role = F.left("role", F.lit(1))
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").otherwise(F.when(role.isin("s", "u", "a"), role).otherwise("o"))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    listed = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    counts = faults.groupBy("conv_id").agg(
        (F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_if("new_turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(listed["letter"], "").alias("turns"),
    )
    return counts.mapInPandas(
        _plan,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<place: int, role: string>>",
    )


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as rows of conv_id, turn (from 0), role and text."""
    wanted = plans.select("conv_id", F.posexplode("repaired").alias("turn", "new"))
    wanted = wanted.select(F.col("conv_id").alias("_conv"), "turn", F.col("new.place").alias("_place"), F.col("new.role").alias("_role"))
    given = faults.select("conv_id", "place", "role", "text")
    joined = wanted.join(given, F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_place") == F.col("place")), "left")
    return joined.select(
        F.col("_conv").alias("conv_id"), "turn", F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Well-formed conversations from rows of conv_id, turn, role and text; other columns are ignored.

    Returns the same columns, turn counting from 0. Blank turns and repeated ones are deleted.
    Roles are told by their first letter; a turn with an empty or unknown role gets another
    one or goes. A conversation of which nothing is worth keeping has no rows. Rows without
    conv_id form one conversation.
    """
    faults = find_faults(turns)
    return repaired_turns(faults, plan_repairs(faults))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text (``role:text`` lines) of each conversation."""
    faults = find_faults(turns)
    plans = plan_repairs(faults)
    line = F.struct("turn", F.concat_ws(":", "role", "text").alias("line"))
    texts = repaired_turns(faults, plans).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.array_join(F.array_sort(F.collect_list(line))["line"], "\n").alias("_text")
    )
    return plans.drop("repaired").join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        *(c for c in plans.columns if c != "repaired"), F.sha2(F.coalesce("_text", F.lit("")), 256).alias("repaired_sha256")
    )
