"""The token automaton against the tokenizers library."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from skyledger.llm.bpe import TokenAutomaton, decode_tokens, encode_texts, read_definition

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def automaton():
    with open(PATH, encoding="utf-8") as file:
        return TokenAutomaton(json.load(file))


def test_equals_library(automaton):
    library = Tokenizer.from_file(PATH)
    random.seed(2)
    pieces = ["a", "aaaa", "the", "\n", " ", "\t", "'s", "é", "日本", "🙂", "0", "123", "==", "<|endoftext|>", "<|endof", "　", "\x1c", "ing", "tion"]
    for _ in range(5000):
        text = "".join(random.choice(pieces) for _ in range(random.randint(0, 15)))
        tokens = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text).tolist() == tokens
        assert automaton.decode(automaton.encode(text)) == library.decode(tokens, skip_special_tokens=False) == text


def test_long_word(automaton):
    text = "ab" * 30_000
    assert automaton.encode(text).tolist() == Tokenizer.from_file(PATH).encode(text).ids


def test_odd_rows(spark, documents):
    definition = read_definition(spark, PATH)
    docs = documents((1, None), (1, ""), (2, "a b"), (None, "a b")).selectExpr("*", "1 AS token_ids")
    found = decode_tokens(encode_texts(docs, definition), definition)
    assert found.columns == ["doc_id", "text", "node", "n_removed", "token_ids", "decoded"]
    assert [r["decoded"] for r in found.collect()] == ["", "", "a b", "a b"]
    assert encode_texts(documents(), definition).collect() == []
