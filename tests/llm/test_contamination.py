"""Benchmark passages in documents against a search for every window."""

import random
import re

from rivulet.llm.contamination import find_contamination


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(rows, items, length):
    windows = [(i, tuple(w[k:k + length])) for i, t in items for w in [words(t)]
               for k in range(max(len(w) - length + 1, 1 if w else 0))]
    out = []
    for doc, text in rows:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(str(item))
        out.append((doc, len(w), len(hit), sorted(found), bool(hit)))
    return sorted(out)


def test_matches_a_search_for_every_window(spark):
    rnd = random.Random(2)
    word = lambda: rnd.choice(["É", "é", "The", "the", "a1", "B", "b", "x_", "ΑΣ", "zz"]) + rnd.choice("abcd")
    text = lambda n: rnd.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, text(rnd.randint(5, 25))) for i in range(12)] + [(50, "lonely word"), (51, ""), (52, None), (12, "Aa")]
    rows = []
    for i in range(60):
        passage = rnd.choice(items[:13])[1]
        rows.append((i, f"{text(rnd.randint(0, 20))} {passage.swapcase() if i % 3 else passage}; {text(4)}" if i % 2 else text(30)))
    rows += [(100, None), (101, ""), (102, "..."), (103, "LONELY-word lonely word word")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for length in (10, 4):
        got = find_contamination(documents, benchmark, length=length).drop("version")
        assert sorted((a, b, c, list(d), e) for a, b, c, d, e in got.collect()) == expected(rows, items, length)


def test_odd_tables(spark):
    rows = [(1, "a b", "k"), (1, "a b", "k"), (None, "a b", None), (None, None, "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([(None, "a"), (7, "b"), (7, "b")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_hit, r["items"]) for r in find_contamination(documents, items).collect())
    assert got == [(0, 0, []), (0, 2, ["7"]), (1, 2, ["7"]), (1, 2, ["7"])]
    assert find_contamination(documents.limit(0), items).count() == 0
    assert find_contamination(documents, items.limit(0)).where("contaminated").count() == 0
