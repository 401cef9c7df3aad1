"""Removal of repeated word passages against a search over all passages of small texts."""

import random
import re

from rivulet.llm.word_repeats import remove_repeated_passages


def expected(rows, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            key = tuple(w[k:k + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(k, k + length)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


def sample(seed):
    """Made-up texts: random words, shared passages, copies, and texts of one repeated word."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(40)] + ["a", "b"]
    text = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    shared = [text(rnd.randint(5, 30)) for _ in range(6)]
    rows = []
    for i in range(80):
        w = text(rnd.randint(0, 40)) + rnd.choice(shared) + text(rnd.randint(0, 20)) + rnd.choice(shared)
        rows.append((i * 3, rnd.choice([" ", "\n", " \t "]).join(w)))
    rows += [(500 + i, rows[i][1]) for i in range(10)]
    rows += [(600, "a " * 50), (601, "a " * 30 + "b"), (602, ""), (603, None), (604, "   "), (605, "\n" + rows[3][1] + " ")]
    rnd.shuffle(rows)
    return rows


def test_matches_a_search_over_all_passages(spark):
    rows = sample(1)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for length, core, prefixes, limit in ((13, 5, (4, 8), 20_000), (6, 2, (1, 3), 3)):
        got = remove_repeated_passages(documents, length=length, core=core, prefixes=prefixes, group_limit=limit)
        assert sorted(map(tuple, got.collect())) == expected(rows, length)


def test_odd_tables(spark):
    line = " ".join(f"x{i}" for i in range(20))
    rows = [(1, line, "k"), (1, line, "k"), (None, line, None), (2, "short", "k"), (None, None, "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeated_passages(documents).collect()))
    assert got == [(0, 0, 0), (0, 20, 20), (1, 20, 0), (1, 20, 0), (2, 1, 0)]
    assert remove_repeated_passages(documents.limit(0)).count() == 0
