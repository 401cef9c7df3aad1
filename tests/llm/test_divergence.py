"""Divergence of sources against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rivulet.llm.divergence import source_divergence, word_ranks


def expected(rows, least, top):
    texts, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        groups.add((lang, source))
        words = [w.encode().lower().decode() for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        texts[lang].update(set(words))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [word for word, n in texts[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]

        def shares(count):
            total = sum(count[word] for word in kept) + 5 * len(kept)
            return [1 + 10**9 * (count[word] + 5) // total for word in kept]

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p - q) for p, q in zip(own[s], own[o])), o.encode()) for o in sources if o != s]
            terms = [(q - p, word.encode()) for p, q, word in zip(own[s], every, kept) if counts[lang, s][word] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_matches_plain_counts(spark):
    rnd = random.Random(8)
    words = ["a", "an", "The", "the", "theatre", "theatres", "theatrex", "théâtre", "ŒUVRE", "漢字", "x" * 40, "X" * 40 + "y", "zz", "q"]
    rows = [(rnd.choice(["en", "en", "fr", None]), rnd.choice(["web", "web", "books", "", None, "漢"]),
             rnd.choice([" ", "-", "7", "\n"]).join(rnd.choices(words, range(1, 15), k=rnd.randint(0, 30)))) for _ in range(500)]
    rows += [("en", "web", None), ("xx", "rare", "hardly any text"), ("xx", "other", "here"), ("en", "long", "the end " * 700_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(5)
    assert sorted(map(tuple, source_divergence(docs, 5, 4).collect())) == expected(rows, 5, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_words_are_ranked_by_their_bytes():
    rnd = random.Random(9)
    words = [bytes(rnd.choice(b"ab") for _ in range(rnd.choice([1, 7, 8, 9, 15, 16, 17, 24]))) for _ in range(2000)]
    ends = np.cumsum([len(w) for w in words])
    pointers, ranks = word_ranks(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert [words[p] for p in pointers] == sorted(words)
    assert all((words[a] == words[b]) == (r == s) for a, b, r, s in zip(pointers, pointers[1:], ranks, ranks[1:]))
