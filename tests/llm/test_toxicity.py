"""Toxicity: held-out accuracy, unseen spellings and odd texts."""

import os

import numpy as np
import pyarrow as pa

from skyledger.llm.jobs import score_toxicity
from skyledger.llm.toxicity import label_toxic, learn, learn_from_labels, score_texts, score_toxicity as score, subwords
from skyledger.llm.words import NOT_ALPHANUMERIC, hash_words


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = score_toxicity(spark, folder)
    assert judged.columns == ["doc_id", "held_out", "score", "predicted"] and judged.count() == 10_000
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = judged.where("held_out").join(truth, "doc_id").collect()
    toxic = np.array([r["toxic"] for r in rows])
    predicted = np.array([r["predicted"] for r in rows])
    assert len(rows) > 1000 and toxic.sum() > 100
    assert predicted[toxic == 1].mean() > 0.75 and predicted[toxic == 0].mean() < 0.02


def training_texts(seed=0, count=400):
    """Invented words; every second text holds made-up insults."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "de", "ki", "lo", "mu", "re", "sa", "ti", "vo", "na"]
    texts = [["".join(rng.choice(syllables, 3)) for _ in range(60)] for _ in range(count)]
    for words in texts[::2]:
        for place in rng.integers(0, len(words), 3):
            words[place] = str(rng.choice(["grumblewort", "snorkfiend"]))
    return [" ".join(words) for words in texts], np.tile([1, 0], count // 2)


def test_unseen_spellings_share_subwords():
    texts, toxic = training_texts()
    model = learn(pa.array(texts), toxic)
    clean = texts[1].split()
    tests = [clean, [*clean[:-3], "Grumblworts!", "snorkfiends", "xgrumblewort"], [*clean[:-3], "bakilo", "demure", "satina"]]
    scores = score_texts(pa.array([" ".join(t) for t in tests]), *model)
    assert scores[1] > 0.7 and max(scores[0], scores[2]) < 0.3


def test_subwords_belong_to_their_words():
    texts = pa.array(["Ab,  cde", None, "", "- !", "é f"])
    words = hash_words(texts, NOT_ALPHANUMERIC)
    counts = np.zeros(len(words.hash), dtype=int)
    for _, word in subwords(texts):
        np.add.at(counts, word, 1)
    # A word of n bytes and its two edges have n parts of three bytes, n - 1 of four and n - 2 of five.
    assert counts.tolist() == [2 + 1, 3 + 2 + 1, 2 + 1, 1]


def test_odd_rows(spark, documents):
    texts, toxic = training_texts()
    docs = documents(*enumerate(texts), (9_000, None), (9_001, ""), (9_002, "?!"), (9_003, "snorkfiend " * 100_000), (9_003, "balo"))
    docs = docs.selectExpr("*", "'kept' AS score")
    labels = spark.createDataFrame([*((i, int(t)) for i, t in enumerate(toxic)), (9_000, 1), (9_001, None), (9_999, 1)], "doc_id long, toxic int")
    found = {(r["doc_id"], r["text"] and r["text"][:4]): r["score"] for r in score(docs, *learn_from_labels(docs, labels)).where("doc_id >= 9000").collect()}
    assert len(found) == 5 and all(0 <= s <= 1 for s in found.values())
    assert found[9_000, None] == found[9_001, ""] == found[9_002, "?!"] < 0.7 < found[9_003, "snor"]
    assert {r["score"] for r in label_toxic(docs, labels.limit(0)).collect()} == {0.5}
    assert label_toxic(docs.limit(0), labels).isEmpty()
