"""URL verdicts: rules by hand, and the models against held-out labels."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from rivulet.llm.urls import ALPHABET, ORDER, SMOOTHING, gram_scores, grams, judge_urls


def test_rules(spark):
    cases = {
        "http://a.com/x?q": ("a.com", "/x", "com/", "allow"),
        "HTTP://WWW.Example.COM/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://b.net/fr/é": ("b.net", "/fr/é", "net/fr/", "block"),
        "no scheme": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def test_unseen_sites_follow_the_models(spark):
    # Made-up URLs: spam words under blocked rules, plain words under allowed ones.
    rnd = random.Random(1)
    plain, spam = ["garden", "history", "music", "science"], ["casino", "pills", "jackpot", "bonus"]
    make = lambda words, host, start: f"http://{rnd.choice(words)}{rnd.randint(0, 99)}.{host}{start}{rnd.choice(words)}/{rnd.choice(words)}"
    rows = [make(plain, "com", "/") for _ in range(300)] + [make(spam, "net", "/es/") for _ in range(300)]
    rows += [make(plain, "org", "/") for _ in range(100)] + [make(spam, "org", "/") for _ in range(100)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert sum(got[i] == "allow" for i in range(600, 700)) > 90
    assert sum(got[i] == "block" for i in range(700, 800)) > 90


def test_scores_match_a_plain_model(spark):
    texts = {"accepted": ["ab/a", "abc", "b.b"], "rejected": ["xa/b", "abx"]}
    rows = [(t, side) for side, ts in texts.items() for t in ts]
    counts = grams(spark.createDataFrame(rows, "address string, side string")).groupBy("gram").agg(
        *(F.count(F.when(F.col("side") == s, 1)).alias(s) for s in texts))
    got = {r.gram: r.score for r in gram_scores(counts).collect()}
    seen = {s: Counter(g for t in ts for g in [("^" * ORDER + t)[i:i + ORDER + 1] for i in range(len(t))]) for s, ts in texts.items()}
    for gram, score in got.items():
        p = {}
        for side, c in seen.items():
            p[side] = 1 / (len(ALPHABET) + 2)
            for order in range(ORDER + 1):
                tail = sum(n for g, n in c.items() if g[ORDER - order:] == gram[ORDER - order:])
                context = sum(n for g, n in c.items() if g[ORDER - order:ORDER] == gram[ORDER - order:ORDER])
                p[side] = (tail + SMOOTHING * p[side]) / (context + SMOOTHING)
        assert abs(score - math.log(p["accepted"] / p["rejected"])) < 1e-9


def test_odd_tables(spark):
    rows = [(1, "http://a.org/", "x"), (1, "http://a.org/", "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    assert sorted(r.verdict for r in judge_urls(pages).collect()) == ["allow", "allow", "block"]
    assert judge_urls(pages.limit(0)).count() == 0
