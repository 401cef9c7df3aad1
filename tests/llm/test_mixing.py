"""Mixing of sources: targets by hand, and words taken near them."""

from collections import defaultdict

from rivulet.llm.mixing import mix_sources


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_sources, rest = {}, set(names), share * sum(sizes.values())
    while True:
        level = rest / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_sources}
        for s in over:
            target[s] = most * sizes[s]
            rest -= target[s]
        open_sources -= over


def test_targets_are_met(spark):
    # Made-up corpus: one source holds most words, one has no name, one has no words.
    rows = [(i, "w " * (i % 37 + (500 if i % 100 == 0 else 0)), "big" if i % 3 else "abcdeÉ"[i % 6]) for i in range(3000)]
    rows += [(5000 + i, "x y z", None) for i in range(40)] + [(6000, None, "none"), (6001, "", "none")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(documents).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes, taken, targets, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
    assert all(r.source_size == sizes[r.source] for r in got)
    for source, target in expected_targets(sizes).items():
        assert abs(targets[source] - target) < 1e-6 * max(target, 1)
        assert abs(taken[source] - target) <= longest[source]
    again = mix_sources(documents.repartition(5))
    assert sorted((r.doc_id, r.copies) for r in again.collect()) == sorted((r.doc_id, r.copies) for r in got)


def test_odd_tables(spark):
    rows = [(1, "a b", "s", "k"), (1, "a b", "s", "k"), (None, "a", None, None), (None, None, None, "k")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = sorted((r.doc_id or 0, r.size) for r in mix_sources(documents).collect())
    assert got == [(0, 0), (0, 1), (1, 2), (1, 2)]
    assert mix_sources(documents.limit(0)).count() == 0
