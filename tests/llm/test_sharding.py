"""Shards of equal counts that keep equal texts together."""

import zlib
from collections import Counter, defaultdict

from rivulet.llm.sharding import shard_documents


def test_shards_are_even_and_keep_copies_together(spark):
    # Made-up texts: a third of all rows are one text, many are pairs or small groups.
    rows = [(i, "hot" if i % 3 == 0 else f"é{i // 8 if i % 2 else i}") for i in range(4003)] + [(9000, None), (9001, "")]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    text = dict(rows)
    slots, shards = defaultdict(set), defaultdict(Counter)
    for r in got:
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r.shard].add(r.slot)
        shards[text[r.doc_id]][r.shard] += 1
    counts = [len(slots[s]) for s in range(8)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(slots[s] == set(range(counts[s])) for s in range(8))
    small = [c for t, c in shards.items() if t not in ("hot", None) and sum(c.values()) > 1]
    assert sum(len(c) == 1 for c in small) > 0.9 * len(small)
    assert len(shards["hot"]) <= 5


def test_odd_tables(spark):
    rows = [(1, "a", 5)] * 3 + [(None, None, None)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = shard_documents(documents).collect()
    assert len(got) == 5 and len({(r.shard, r.slot) for r in got}) == 5
    assert shard_documents(documents.limit(0)).count() == 0


def test_copies_stay_together_while_a_shard_has_room(spark):
    # Made-up texts: a third of all rows are one text, the others are pairs.
    rows = [(i, "hot" if i % 3 == 0 else f"pair {i // 6}-{i % 3}") for i in range(24000)]
    shards, counts = defaultdict(set), Counter()
    for r in shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        shards[rows[r.doc_id][1]].add(r.shard)
        counts[r.shard] += 1
    assert set(counts.values()) == {3000}
    # Only the pair at the end of a shard may be cut.
    assert sum(len(s) > 1 for t, s in shards.items() if t != "hot") <= 7
