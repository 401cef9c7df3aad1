"""Groups of similar documents against a comparison of all pairs."""

import random
import re
from types import SimpleNamespace

from rivulet.llm.similar_sets import set_texts, similar_groups


def expected(rows, k, percent):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + k]) for j in range(max(len(w) - k + 1, 1 if w else 0))}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def sample(seed, n):
    """Made-up texts: chains of ever more changed copies, shared openings, and odd ones."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("ABcdefghijklmnop") + str(rnd.randint(0, 30))
    opening = [word() for _ in range(12)]
    rows = []
    while len(rows) < n:
        text = (opening if rnd.random() < 0.5 else []) + [word() for _ in range(rnd.randint(1, 60))]
        for _ in range(rnd.choice([1, 1, 1, 2, 15])):
            rows.append(list(text))
            for _ in range(rnd.randint(0, 2)):
                at = rnd.randrange(len(text))
                text[at:at + rnd.randint(0, 1)] = [word()]
    out = [(i * 2, " ".join(t)) for i, t in enumerate(rows)]
    return out + [(9001, ""), (9002, None), (9003, " \n"), (9004, "One two"), (9005, "one  TWO"), (9006, "É"), (9007, "é")]


def test_matches_a_comparison_of_all_pairs(spark):
    rows = sample(5, 260)
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for k, percent in ((4, 85), (3, 60)):
        got = similar_groups(documents, k=k, percent=percent)
        assert sorted(map(tuple, got.collect())) == expected(rows, k, percent)


def test_odd_tables(spark):
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 1), (None, "a b c d e f", None), (None, None, 2), (3, "x", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(documents).collect())
    assert got == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (3, 1, 3)]
    assert similar_groups(documents.limit(0)).count() == 0


def test_few_texts_are_found_without_shuffling_all(spark):
    texts = spark.createDataFrame([(i, 0, f"text {i}") for i in range(20)], "doc long, version long, text string")
    sets = spark.createDataFrame([(i + 100, i, 0) for i in range(20)], "set long, doc long, version long")
    pairs = spark.createDataFrame([(103, 107), (107, 111)], "a long, b long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = set_texts(SimpleNamespace(stored=lambda df, name: df), texts, sets, pairs, "texts")
        assert sorted(map(tuple, found.collect())) == [(103, "text 3"), (107, "text 7"), (111, "text 11")]
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"BroadcastHashJoin \[doc#\d+L, version#\d+L\]", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
