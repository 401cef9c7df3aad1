"""Each stage of the corpus pipeline on a small made-up corpus, and all of them in a row."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = {"en": "the of and river house water stone garden winter letter morning people yellow".split(),
         "de": "der und nicht wasser haus stein garten winterlich brief morgen leute gelb schon".split()}
PASSAGE = "what is the largest lake that lies wholly within one single country"


def sentence(rnd, lang, n=60):
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", "en", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rnd = random.Random(2)
    rows = [(i, sentence(rnd, "en" if i % 3 else "de"), "en" if i % 3 else "de", f"s{i % 4}", 0) for i in range(400)]
    rows += [(500 + i, rows[i][1] + " end", rows[i][2], "copies", 0) for i in range(30)]
    rows += [(600, sentence(rnd, "en") + " " + PASSAGE + " " + sentence(rnd, "en"), "en", "s1", 0), (601, None, "en", "s1", 0),
             (602, "", None, None, 0), (None, sentence(rnd, "en"), "en", "s2", None), (603, sentence(rnd, "de", 40_000), "de", "s0", 0),
             (604, "中文字符與其他文字" * 40, None, "s0", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = stage(spark, docs, corpus)
    assert left.columns == docs.columns
    assert stage(spark, docs.limit(0), corpus).count() == 0
    return [r.doc_id for r in left.collect()]


def test_languages(spark, corpus):
    ids = kept(spark, corpus, pipeline.language)
    assert 604 not in ids and {0, 1, 500, 600, 603} <= set(ids)


def test_near_duplicates(spark, corpus):
    ids = kept(spark, corpus, pipeline.near_duplicates)
    assert set(range(400)) | {600, 601, 602, 603, 604, None} == set(ids)


def test_decontamination(spark, corpus):
    ids = kept(spark, corpus, pipeline.decontamination)
    assert len(ids) == 436 and 600 not in ids


def test_mixing(spark, corpus):
    ids = kept(spark, corpus, pipeline.mixing)
    assert len(ids) > 400 and set(ids) <= {None, *range(400), *range(500, 530), *range(600, 605)}


def test_all_stages(spark, corpus):
    placed = pipeline.run(spark, corpus)
    assert 300 < placed.count() < 1000
    counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert max(counts) - min(counts) <= 1
