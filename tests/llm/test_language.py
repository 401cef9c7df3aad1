"""Language models: probabilities add up, and held-out texts are recognised."""

import os

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm.language import BITS, KneserNey, four_fifths, identify_languages, trigrams


def test_probabilities_add_up():
    codes, _ = trigrams(["the cat sat on the mat, and that was that", "Émile était là"])
    model = KneserNey(*np.unique(codes, return_counts=True))
    for context in (codes[5] >> BITS, codes[20] >> BITS, ord("q") << BITS | ord("q")):
        p = np.exp2(-model.bits((context << BITS) + np.arange(1 << BITS)))
        assert abs(p.sum() - 1) < 1e-6


def test_trigrams_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["Ab, c", "", None, "  É1x ", "..."]
    codes, before = trigrams(texts)
    for i, t in enumerate(texts):
        alone, n = trigrams([t])
        assert codes[before[i]:before[i + 1]].tolist() == alone[:n[1]].tolist()


def test_held_out_texts_are_recognised(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = identify_languages(documents, four_fifths()).join(documents.select("doc_id", "lang", "n_chars"), "doc_id")
    held_out = found.where(~F.col("trained") & (F.col("n_chars") > 50)).collect()
    assert len(held_out) > 100
    assert sum(r.lang_pred == r.lang for r in held_out) > 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in held_out)


def test_odd_tables(spark):
    # Made-up rows: gibberish, texts without letters, and rows without a language.
    rows = [(i, f"the house and the garden number {'abcdefgh'[i % 8]} are here in the old town " * 4, "en", "x") for i in range(40)]
    rows += [(100, None, "en", "x"), (100, "12 ...", None, None), (None, "the garden", None, None), (101, "zxqvkj" * 40, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = identify_languages(documents, F.col("doc_id") < 100)
    assert sorted((r.lang_pred, r.rejected) for r in got.where("doc_id IS NULL OR doc_id >= 100").collect()) == [
        ("en", False), ("en", True), ("und", True), ("und", True)]
    assert identify_languages(documents.limit(0), F.lit(True)).count() == 0
    assert {r.lang_pred for r in identify_languages(documents, F.lit(False)).collect()} == {"und"}


def test_short_texts_are_judged_by_a_wider_limit(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts of random letters and in languages that no model has learnt.
    odd = ["zxqvkjwpfhgbzzkqxwvj", "qpwk xzvj kkqz wvxq jzzp fqxk", "Wszyscy ludzie rodzą się wolni i równi", "Все люди рождаются"]
    more = spark.createDataFrame([(-i, t, None) for i, t in enumerate(odd, 1)], "doc_id long, text string, lang string")
    found = identify_languages(documents.unionByName(more), four_fifths() & (F.col("doc_id") >= 0))
    assert [r.rejected for r in found.where("doc_id < 0").collect()] == [True] * len(odd)
    short = found.join(documents.where("length(text) BETWEEN 10 AND 150").select("doc_id"), "doc_id", "left_semi").collect()
    assert len(short) > 20 and sum(r.rejected for r in short) < 0.05 * len(short)
