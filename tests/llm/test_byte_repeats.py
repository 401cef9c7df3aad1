"""Removal of repeated byte strings against a search over all strings of small texts."""

import random
from collections import Counter

import numpy as np

from rivulet.llm.byte_repeats import remove_repeated_bytes, shared_starts


def expected(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    n = Counter(d[k:k + length] for _, d in data for k in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if n[d[k:k + length]] > 1:
                gone[k:k + length] = True
        gone = gone[:len(d)]
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((i, len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone])))
    return sorted(out)


def sample(seed):
    """Made-up texts: random letters, shared passages, copies, and texts that repeat themselves."""
    rnd = random.Random(seed)
    text = lambda n: "".join(rnd.choice("abcdeé ") for _ in range(n))
    shared = [text(rnd.randint(20, 120)) for _ in range(5)]
    rows = [(i, text(rnd.randint(0, 80)) + rnd.choice(shared) + text(rnd.randint(0, 60)) + rnd.choice(shared))
            for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(6)]
    rows += [(200, "x" * 90), (201, "xyz" * 40), (202, ""), (203, None), (204, "q" * 29), (205, "r" * 30), (206, "s" * 31),
             (207, "ab\0" * 5 + text(40))]
    rnd.shuffle(rows)
    return rows


def test_shared_starts_match_a_count():
    rnd = random.Random(3)
    for size, letters in ((1, "a"), (50, "a"), (400, "ab"), (3000, "abc")):
        data = bytes(ord(rnd.choice(letters)) for _ in range(size)) + b"\xff"
        for length in (1, 5, 9):
            n = Counter(data[k:k + length] for k in range(len(data) - length + 1))
            got = shared_starts(np.frombuffer(data, np.uint8), length)
            for k in range(len(data) - length):
                assert got[k] == (n[data[k:k + length]] > 1), (size, length, k)


def test_matches_a_search_over_all_strings(spark):
    rows = sample(1)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for length, core, limit in ((30, 10, 2_000), (30, 8, 2)):
        got = remove_repeated_bytes(documents, length=length, core=core, group_limit=limit)
        assert sorted((a, b, c, d, bytes(e)) for a, b, c, d, e in got.collect()) == expected(rows, length)


def test_odd_tables(spark):
    line = "".join(chr(97 + i * i % 26) for i in range(300))
    rows = [(1, line, "k"), (1, line, "k"), (None, "short", None), (None, None, "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_bytes(documents).collect())
    assert got == [(0, 0, 0, 0), (0, 5, 0, 0), (1, 300, 300, 1), (1, 300, 300, 1)]
    assert remove_repeated_bytes(documents.limit(0)).count() == 0
