"""Bring chat records of different layouts into one form and format them for training.

A record is a JSON text. Its fingerprint is a hash of its nested field paths, values
left aside. Each known fingerprint selects a declarative mapping that says where the
turns, their roles and their texts are. The canonical turns are then written with one
template, which can be read back without loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"

#: Strings that steer common chat models. Inside texts they are escaped.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(re.escape(TURN_START) + r"([^\n]*)\n(.*?)" + re.escape(TURN_END), re.DOTALL)


class Listed(NamedTuple):
    """Turns stand in a list, each with a role and a text field."""

    turns: str
    role: str
    text: str


class Fixed(NamedTuple):
    """Turns stand in named fields; fields of the same role that follow each other are one turn."""

    fields: tuple[tuple[str, str], ...]


#: Field paths of known layouts and how to read them.
LAYOUTS: dict[tuple[str, ...], Listed | Fixed] = {
    ("turns[].role", "turns[].text"): Listed("turns", "role", "text"),
    ("messages[].content", "messages[].role"): Listed("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): Listed("conversations", "from", "value"),
    ("completion", "prompt"): Fixed((("user", "prompt"), ("assistant", "completion"))),
    ("prompt", "response"): Fixed((("user", "prompt"), ("assistant", "response"))),
    ("instruction", "output"): Fixed((("user", "instruction"), ("assistant", "output"))),
    ("input", "instruction", "output"): Fixed((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    ("context", "instruction", "response"): Fixed((("user", "instruction"), ("user", "context"), ("assistant", "response"))),
}

#: Fields that describe a record and hold nothing of its conversation; no fingerprint covers them.
DESCRIPTIVE = {"id", "category", "source", "dataset", "language", "lang", "model", "score", "timestamp", "tags", "metadata"}

#: Names of the usual roles in records that say whom a turn is from.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields that hold a plain value; ``[]`` stands for any place in a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """Role and text of each turn; None if the text isn't a record of a known layout. NULL roles and texts are empty."""
    try:
        parsed = json.loads(record or "")
    except ValueError:
        return None
    if isinstance(parsed, dict):
        parsed = {name: value for name, value in parsed.items() if name not in DESCRIPTIVE}
    mapping = MAPPINGS.get(fingerprint(tuple(field_paths(parsed))))
    if isinstance(mapping, Listed):
        turns = [(turn.get(mapping.role), turn.get(mapping.text)) for turn in parsed[mapping.turns]]
    elif isinstance(mapping, Fixed):
        turns = []
        for role, field in mapping.fields:
            text = parsed[field]
            if turns and turns[-1][0] == role:
                turns[-1] = (role, f"{turns[-1][1]}\n{text}" if text else turns[-1][1])
            else:
                turns.append((role, text))
    else:
        return None
    as_text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x)
    names = ROLES if getattr(mapping, "role", None) == "from" else {}
    return [(names.get(as_text(role), as_text(role)), as_text(text)) for role, text in turns]


def escape(text: str) -> str:
    """Put a backslash after the first character of control strings, and one more where one stands there already."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][1:].removeprefix("\\"), text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the character ranges to learn from: the assistant's texts."""
    out, mask, at = [], [], 0
    for role, text in turns:
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{TURN_START}{name}{ROLE_END}", escape(text)
        if role == "assistant":
            mask.append({"first": at + len(head), "end": at + len(head) + len(body)})
        out += [head, body, TURN_END]
        at += len(head) + len(body) + len(TURN_END)
    return "".join(out), mask


def parse_formatted(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    name = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(name(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame) -> DataFrame:
    """Format chat records (conv_id, record) and add formatted and loss_mask.

    loss_mask lists the ranges of characters to learn from. Both are NULL for a
    record that isn't JSON or has an unknown layout. Records are handled one by one,
    so repeated ones give equal rows. Other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = map(canonical_turns, batch.pop("record"))
            both = [format_turns(t) if t is not None else (None, None) for t in turns]
            yield batch.assign(formatted=[b[0] for b in both], loss_mask=[b[1] for b in both])

    return records.select("conv_id", "record").mapInPandas(
        run, "conv_id long, formatted string, loss_mask array<struct<first: int, end: int>>"
    )


def gather_records(turns: DataFrame) -> DataFrame:
    """One record per conversation from rows of single turns (conv_id, turn, role, text).

    Turns are put in order of turn, NULL first; rows with the same turn all stay, in
    order of role and text. Rows without conv_id form one conversation.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    listed = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(listed.alias("turns"))).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text of formatted conversations, as digests and sizes.

    turns_sha256 covers role, line feed, text and line feed of each turn, loss_sha256 the
    unescaped text under the loss mask. A record that could not be formatted has a row of NULLs.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, mask in zip(batch["conv_id"], batch["formatted"], batch["loss_mask"]):
                if text is None:
                    rows.append((conv_id, *[None] * 5))
                    continue
                turns = parse_formatted(text)
                learned = "".join(unescape(text[m["first"] : m["end"]]) for m in mask)
                rows.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            found = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            yield found.astype({name: "Int64" for name in ("n_turns", "loss_chars", "formatted_chars")})

    return formatted.mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns and read the result back."""
    return read_back(format_records(gather_records(turns)))
