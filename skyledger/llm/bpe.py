"""Encode texts to byte-pair tokens with an automaton, and decode them again.

Byte-pair encoding replaces pairs of neighbouring tokens in the order of a merge
list. The automaton says the same without replaying the list: its states are the
tokens, and token y may follow token x only if no merge would have joined or cut
across their border. Exactly one path of tokens spells a given word, and that path
is the word's encoding.

The merges are compiled one after another. The gadget of merge (a, b) -> ab adds the
state ab, which is left as b was at that moment and entered as a was, and closes
the step from a to b. A gadget stores just that; what a state has taken over is
looked up when a step is first used, and kept in the table of transitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import text_blocks

#: How a text is split into words before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words and transitions a task remembers.
CACHED_WORDS, CACHED_STEPS = 200_000, 500_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes of every token of a byte-level vocabulary; all that decoding needs."""

    def __init__(self, parsed: dict):
        """``parsed``: content of a tokenizer file with a byte-level BPE model."""
        to_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.bytes_of = {i: bytes(map(to_byte.__getitem__, t)) for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}

    def decode(self, tokens: np.ndarray) -> str:
        """The bytes on the path's arcs as text; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, tokens.tolist())).decode("utf-8", "replace")


class TokenAutomaton(Vocabulary):
    """A byte-level vocabulary with its merges, compiled to transitions between tokens."""

    def __init__(self, parsed: dict):
        super().__init__(parsed)
        vocabulary, special = parsed["model"]["vocab"], set(self.special.values())
        self.token_of = {b: i for i, b in self.bytes_of.items() if i not in special}
        self.longest = max(map(len, self.token_of))
        self.words = regex.compile(PATTERN)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.built: dict[int, int] = {}
        self.entered_as: dict[int, int] = {}
        self.left_as: dict[int, int] = {}
        self.closed: dict[tuple[int, int], int] = {}
        for moment, merge in enumerate(parsed["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            self.add_gadget(moment, vocabulary[first], vocabulary[second], vocabulary[first + second])
        self.steps: dict[tuple[int, int], bool] = {}
        whole: dict[int, bool] = {}
        self.token_of = {b: i for b, i in self.token_of.items() if self._whole(i, whole)}
        self.encode_word = lru_cache(maxsize=CACHED_WORDS)(self._encode_word)

    def add_gadget(self, moment: int, first: int, second: int, joined: int) -> None:
        self.closed.setdefault((first, second), moment)
        if joined not in self.built:
            self.built[joined], self.entered_as[joined], self.left_as[joined] = moment, first, second

    def may_follow(self, before: int, after: int) -> bool:
        """Whether the automaton has a step from one token to another."""
        known = self.steps.get((before, after))
        if known is None:
            if len(self.steps) >= CACHED_STEPS:
                self.steps.clear()
            known = self.steps[before, after] = self._look_up(before, after, len(self.closed))
        return known

    def _look_up(self, before: int, after: int, until: int) -> bool:
        """Whether the step was open until a moment: follow what both states took over when they were built."""
        while True:
            if self.closed.get((before, after), until) < until:
                return False
            age, next_age = self.built.get(before, -1), self.built.get(after, -1)
            if age == next_age == -1:
                return True
            if next_age >= age:
                # Merges go from left to right, so a pair that could be joined across the border at that moment was.
                until, after = next_age + 1, self.entered_as[after]
            else:
                until, before = age, self.left_as[before]

    def _whole(self, token: int, known: dict[int, bool]) -> bool:
        """Whether a token's own bytes are encoded as that token: its two parts stood side by side until joined."""
        if token not in self.built:
            return True
        if token not in known:
            first, second = self.entered_as[token], self.left_as[token]
            known[token] = (
                self._whole(first, known) and self._whole(second, known) and self._look_up(first, second, self.built[token])
            )
        return known[token]

    def _encode_word(self, word: str) -> bytes:
        """The path that spells a word, as 32-bit token ids.

        Each beginning of the word has just one path. So a place that leads to no
        end is never tried again, and the time grows with the word's length.
        """
        data, token_of, may_follow = word.encode(), self.token_of, self.may_follow
        size, path, starts = len(data), [-1], []
        dead, at = set(), 0
        while at < size:
            for end in range(min(size, at + self.longest), at, -1):
                token = token_of.get(data[at:end])
                if token is not None and end not in dead and (at == 0 or may_follow(path[-1], token)):
                    path.append(token)
                    starts.append(at)
                    at = end
                    break
            else:
                dead.add(at)
                path.pop()
                at = starts.pop()
        return np.array(path[1:], dtype=np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        parts: list[bytes] = []
        at = 0
        for found in self.specials.finditer(text) if self.specials else ():
            parts += map(self.encode_word, self.words.findall(text[at : found.start()]))
            parts.append(np.int32(self.special[found[0]]).tobytes())
            at = found.end()
        parts += map(self.encode_word, self.words.findall(text[at:]))
        return np.frombuffer(b"".join(parts), dtype=np.int32)


@lru_cache(maxsize=1)
def _compiled(definition: str) -> TokenAutomaton:
    return TokenAutomaton(json.loads(definition))


@lru_cache(maxsize=1)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(json.loads(definition))


def _columns(docs: DataFrame, added: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), added])


def read_definition(spark: SparkSession, path: str):
    """A tokenizer file, read by the driver and sent to each executor once; such files are a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, definition) -> DataFrame:
    """Add token_ids (array of int) to documents; a NULL text is encoded as an empty one.

    Each row is encoded on its own and whole. A column named token_ids is replaced.
    Special tokens of the tokenizer are recognised inside texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _compiled(definition.value)
        for batch in (b for batch in batches for b in text_blocks(batch)):
            tokens = [automaton.encode(text) if text else np.empty(0, np.int32) for text in map(pa.StringScalar.as_py, batch.column("text"))]
            sizes = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            values = np.concatenate(tokens) if tokens else np.empty(0, np.int32)
            ids = pa.ListArray.from_arrays(pa.array(sizes), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "token_ids"])

    docs = docs.drop("token_ids")
    return docs.mapInArrow(run, _columns(docs, "token_ids array<int>"))


def decode_tokens(encoded: DataFrame, definition) -> DataFrame:
    """Add decoded (string) to rows with token_ids; NULL and empty arrays give empty text. A column decoded is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            texts = [vocabulary.decode(t.values.to_numpy()) if t.is_valid and len(t) else "" for t in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, _columns(encoded, "decoded string"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every document and return digests of both: of the ids joined by commas and of the text."""
    definition = read_definition(docs.sparkSession, tokenizer_path)
    both = decode_tokens(encode_texts(docs.select("doc_id", "text"), definition).drop("text"), definition)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
