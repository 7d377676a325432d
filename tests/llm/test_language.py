"""Language identification: held-out accuracy and odd texts."""

import os

from skyledger.llm.jobs import identify_languages
from skyledger.llm.language import identify_language, keep_identified, learn_profiles


def test_held_out_accuracy(spark, sf01):
    truth = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    judged = identify_languages(spark, sf01).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL").collect()
    assert len(judged) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.97 * len(judged)


def test_odd_texts(spark, documents):
    labelled = spark.createDataFrame(
        [(1, "the house and the tree", "en"), (2, "das Haus und der Baum", "de"), (3, None, "fr"), (4, "x", None)],
        "doc_id long, text string, lang string",
    )
    profiles = learn_profiles(labelled)
    assert set(profiles) == {"en", "de"}
    rows = [(1, None), (2, ""), (3, "123 -- !"), (4, "the tree"), (5, "und der Baum " * 5000), (5, "ДОМ")]
    found = identify_language(documents(*rows), profiles).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en", "de", "de"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_language(documents(*rows), {}).where("lang_pred <> 'und'").isEmpty()
    assert learn_profiles(labelled.limit(0)) == {}


def test_only_texts_without_letters_are_dropped(spark, documents):
    rows = [(1, None), (2, "12"), (3, "the tree"), (4, "y")]
    docs = documents(*rows).selectExpr("*", "'en' AS lang")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4]
