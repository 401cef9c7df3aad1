"""Exact Jaccard join of documents as sets of word shingles, and the groups it links.

Sets are ordered by how frequent their shingles are. Two similar sets share a shingle among
their rarest few, so those form the index: one list of sets per shingle, sorted by size.
Each list is split into blocks of sets whose sizes can be similar, and the first set of a
block leads it. Answers are then derived from relations between sets instead of comparing
all pairs of a list:

* every set is compared with the leaders of its blocks only, and similar ones are linked;
* two sets that links already join need no comparison, so a large group of copies costs one
  comparison for each of them;
* for the rest of a list, the sizes of the overlaps with the common leader bound the overlap
  of two sets, and only pairs that can still be similar are compared: first each set with its
  likeliest partner in another group, then with more and more of them, until none is left.

Before texts are moved for a comparison, the parities of both sets' shingles over a few bits
bound their overlap from above, which rules out most sets that are not similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import passages as ps
from rivulet.llm import textblocks as tb
from rivulet.llm.workspace import Workspace
from rivulet.operators.codes import bounded_broadcast
from rivulet.operators.components import connected_components

#: Counters of the shingle frequencies (a shingle shares one with others; only the order of
#: shingles depends on it, never a result).
COUNTERS = 1 << 18

#: Parts in which lists are searched for the first time. Each entry of a list carries its set's
#: parities then, several times the size of all texts, so only a part of them is shuffled at once.
LIST_PARTS = 4

#: How many times more partners each round proposes for a set than the round before.
PARTNER_GROWTH = 4


def shingle_frequencies(texts: DataFrame, k: int) -> np.ndarray:
    """Frequency of every shingle of all texts, summed in :data:`COUNTERS` counters."""
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                tokens, _ = text_shingles(block, k)
                total += np.bincount((tokens >> np.uint64(46)).astype(np.int64), minlength=COUNTERS)
        parts = total.reshape(slices, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(slices)), pa.array([p.tobytes() for p in parts])],
                                         names=["slice", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in parts.column("counts").to_pylist())
        return pa.table({"slice": parts.column("slice")[:1], "counts": pa.array([total.tobytes()])})

    rows = (texts.select("text").mapInArrow(count, "slice long, counts binary")
            .groupBy("slice").applyInArrow(add, "slice long, counts binary").collect())
    found = {r.slice: np.frombuffer(r.counts, np.int64) for r in rows}
    return np.concatenate([found[i] for i in range(slices)]) if found else np.zeros(COUNTERS, np.int64)


def text_shingles(block: tb.Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, counts = tb.word_bounds(block)
    return tb.shingles(tb.word_hashes(block, starts, ends, lower=True), counts, k)


def least_overlap(a, b, percent: int):
    """The smallest overlap at which sets of sizes ``a`` and ``b`` are similar: 100 times the
    overlap is at least ``percent`` times the union."""
    return -(-percent * (a + b) // (100 + percent))


def shingle_sets(texts: DataFrame, k: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per text: number of distinct shingles, a hash of the set as its key, the set's parity bits,
    and its rarest shingles."""
    rank = np.ceil(np.log2(frequencies + 1) * 4).astype(np.uint64) << np.uint64(56)
    shared = texts.sparkSession.sparkContext.broadcast(rank)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column("text")):
                tokens, before = text_shingles(block, k)
                tokens = shared.value[(tokens >> np.uint64(46)).astype(np.int64)] | (tokens >> np.uint64(8))
                size, whole, parity, rarest = [], [], [], []
                for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
                    own = np.unique(tokens[a:b])
                    n = len(own)
                    size.append(n)
                    whole.append(int(tb.mix(own).sum(dtype=np.uint64).view(np.int64)) if n else 0)
                    parity.append(parities(own))
                    rarest.append(own[:n - -(-percent * n // 100) + 1].view(np.int64) if n else own.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(block.first, len(block)) for c in ("doc", "version")),
                     pa.array(size, pa.int64()), pa.array(whole, pa.int64()),
                     pa.array(parity, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
                    names=["doc", "version", "size", "set", "parity", "rarest"])

    return texts.mapInArrow(build, "doc long, version long, size long, set long, parity binary, rarest array<long>")


def parities(tokens: np.ndarray) -> bytes:
    """For each of a power of two of bits (two to four for each token): whether an odd number of
    the tokens falls on it."""
    bits = max(64, 2 << len(tokens).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1,
                       bitorder="little").tobytes()


def differing_bits(x: bytes, y: bytes) -> int:
    """A lower bound of how many tokens are in one set only."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


def whole_lists(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[list[np.ndarray]]:
    """The rows of sorted batches as arrays, cut only between two lists (first column)."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        now = [np.asarray(batch.column(c)) for c in columns]
        if rest is not None:
            now = [np.concatenate(x) for x in zip(rest, now)]
        cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
        if cut:
            yield [x[:cut] for x in now]
        rest = [x[cut:] for x in now]
    if rest is not None and len(rest[0]):
        yield rest


def lead_blocks(percent: int):
    """Give each entry of a list with several sets the leader of its block."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in whole_lists(batches, ["token", "size", "place", "set"]):
            once = np.concatenate(([True], (lists[0][1:] != lists[0][:-1]) | (lists[3][1:] != lists[3][:-1])))
            token, size, place, member = (x[once] for x in lists)
            new = np.concatenate(([True], token[1:] != token[:-1]))
            start = np.flatnonzero(new)
            length = np.diff(np.append(start, len(token)))
            head = np.repeat(start, length)
            for s, n in zip(start.tolist(), length.tolist()):
                if n > 1 and percent * size[s + n - 1] > 100 * size[s]:
                    at = s
                    while at < s + n:
                        head[at:s + n] = at
                        at += int(np.searchsorted(size[at:s + n] * percent, 100 * size[at], "right"))
            keep = np.repeat(length, length) > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[keep]) for x in (token, size, place, member, member[head])],
                names=["token", "size", "place", "set", "leader"])

    return lead


def open_pairs(percent: int, partners: int):
    """Pairs ``a``, ``b`` of a list that no link joins yet and that can still be similar: for each
    set the likeliest ``partners``. Lists in which a set has more of them are named as ``token`` in
    rows of their own."""

    def pairs_of(size, place, member, leader, at_least, at_most, component, parity) -> Iterator[tuple[int | None, int]]:
        folded: dict[int, np.ndarray] = {}
        for i in range(len(size) - 1):
            last = int(np.searchsorted(size * percent, 100 * size[i], "right"))
            j = np.flatnonzero(component[i + 1:last] != component[i]) + i + 1
            least = least_overlap(size[i], size[j], percent)
            most = np.minimum(place[i], place[j]) + np.minimum(size[i] - place[i], size[j] - place[j])
            related = (np.minimum(at_most[i], at_most[j])
                       + np.minimum(size[i] - at_least[i], size[j] - at_least[j]))
            most = np.where(leader[j] == leader[i], np.minimum(most, related), most)
            j, least = j[most >= least], least[most >= least]
            if not len(j):
                continue
            # Longer sets have more bits; theirs fold onto those of the shorter one.
            bits = len(parity[i])
            if bits not in folded:
                folded[bits] = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, bits // 8), axis=0)
                                         if len(p) >= bits else np.zeros(bits // 8, np.uint64) for p in parity])
            apart = np.bitwise_count(folded[bits][j] ^ folded[bits][i]).sum(1, dtype=np.int64)
            hit = (size[i] + size[j] - apart) // 2 >= least
            if hit.any():
                j, apart = j[hit], apart[hit]
                if len(j) > partners:
                    j = j[np.argpartition(apart, partners - 1)[:partners]]
                    yield None, member[i]
                yield from ((member[i], x) for x in member[j])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["token", "size", "place", "set", "leader", "at_least", "at_most", "component", "parity"]
        for lists in whole_lists(batches, names):
            start = np.flatnonzero(np.concatenate(([True], lists[0][1:] != lists[0][:-1])))
            found: set[tuple[int | None, int | None, int | None]] = set()
            for s, e in zip(start, np.append(start[1:], len(lists[0]))):
                found |= {(lists[0][s], None, None) if a is None else (None, min(a, b), max(a, b))
                          for a, b in pairs_of(*(x[s:e] for x in lists[1:]))}
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["token", "a", "b"])

    return search


def bounded_overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` with the most that they can have in common, and whether that is enough."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("m")) + np.asarray(batch.column("n"))
            apart = np.array([differing_bits(x, y) for x, y in zip(*(batch.column(c).to_pylist() for c in "xy"))], np.int64)
            most = (sizes - apart) // 2
            least = least_overlap(np.asarray(batch.column("m")), np.asarray(batch.column("n")), percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(most), pa.array(most >= least)],
                names=["a", "b", "at_most", "possible"])

    left = sets.select(F.col("set").alias("a"), F.col("size").alias("m"), F.col("parity").alias("x"))
    right = sets.select(F.col("set").alias("b"), F.col("size").alias("n"), F.col("parity").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "m", "n", "x", "y").mapInArrow(
        bound, "a long, b long, at_most long, possible boolean")


def set_texts(work: Workspace, texts: DataFrame, sets: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """One text for each set of the pairs. Where the texts are is stored first, and brought to the
    texts; all texts are shuffled only if too many are wanted for that."""
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    places = work.stored(sets.join(wanted, "set").select("set", "doc", "version"), f"{name}-places")
    return work.stored(texts.join(bounded_broadcast(places), ["doc", "version"]).select("set", "text"), name)


def overlaps(pairs: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """The exact overlap of each pair ``a``, ``b`` of sets, and the sum of their sizes."""

    def shingles(column: pa.Array) -> Iterator[np.ndarray]:
        for block in tb.blocks(column):
            tokens, before = text_shingles(block, k)
            yield from (np.unique(tokens[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, b = [], np.asarray(batch.column("b"))
            # Pairs come sorted by their second set, so its text is mostly that of the pair before.
            new = np.append(True, b[1:] != b[:-1])[:len(b)]
            second = shingles(batch.column("y").filter(pa.array(new)))
            for x, other in zip(shingles(batch.column("x")), new.tolist()):
                y = next(second) if other else y
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                found.append((int((y[at] == x).sum()), len(x) + len(y)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), *(pa.array(c, pa.int64()) for c in zip(*found))]
                if found else [pa.array([], pa.int64())] * 4, names=["a", "b", "overlap", "sizes"])

    left = texts.select(F.col("set").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("set").alias("b"), F.col("text").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(
        count, "a long, b long, overlap long, sizes long").distinct()


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths, directly or through others.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (smallest id of the
    group), one row per input row. Words are split at ASCII white space, A-Z lower-cased. A text
    of fewer than ``k`` words is one shingle; a text without words has an empty set and is
    linked with nothing. Rows without an id count as one document, the last. Rows of one id
    belong to each group that one of them belongs to. Other columns are ignored. An empty table
    gives an empty result.
    """
    work = Workspace(documents.sparkSession, "similar-sets")
    texts = ps.keyed(documents, id_col, text_col)
    rows = work.stored(shingle_sets(texts, k, percent, shingle_frequencies(texts, k)), "rows")
    index = rows.where("size > 0").select("set", "size", F.posexplode("rarest").alias("place", "token"))
    entries = work.stored(index.withColumn("place", F.col("place").cast("long")).repartition("token")
                          .sortWithinPartitions("token", "size", "set").mapInArrow(
        lead_blocks(percent), "token long, size long, place long, set long, leader long"), "entries")
    sets = work.stored(rows.where("size > 0").groupBy("set").agg(
        F.min(F.struct("doc", "version")).alias("at"), F.first("size").alias("size"), F.first("parity").alias("parity")
    ).select("set", "at.*", "size", "parity"), "sets")
    members = work.stored(rows.select("doc", "size", "set"), "members")
    work.drop("rows")

    similar = F.expr(f"100 * overlap >= {percent} * (sizes - overlap)")
    led = entries.where("set <> leader").select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct()
    led = work.stored(bounded_overlaps(led, sets, percent), "led")
    possible = led.where("possible").select("a", "b")
    compared = work.stored(overlaps(possible, set_texts(work, texts, sets, possible, "led-texts"), k), "compared")
    work.drop("led-texts")
    joined = connected_components(compared.where(similar).select("a", "b"))

    known = led.join(compared, ["a", "b"], "left").select(
        F.col("a").alias("set"), F.col("b").alias("leader"), F.coalesce("overlap", F.lit(0)).alias("at_least"),
        F.coalesce("overlap", "at_most").alias("at_most"))
    lists = work.stored(entries.join(known, ["set", "leader"], "left").select(
        "token", "size", "place", "set", "leader", F.coalesce("at_least", "size").alias("at_least"),
        F.coalesce("at_most", "size").alias("at_most")), "lists-0")
    work.drop("entries", "led")
    step, partners = 0, 1
    while True:
        step += 1
        placed = lists.join(joined.withColumnRenamed("node", "set"), "set", "left").withColumn(
            "component", F.coalesce("component", "set"))
        unjoined = placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where(
            "x <> y").select("token")
        # Stored before the parities are added, so that each part repeats none of these joins.
        related = work.stored(placed.join(unjoined, "token", "left_semi"), f"related-{step}")
        work.drop(f"lists-{step - 1}")
        parts = 1 if step > 1 else LIST_PARTS
        still_open = reduce(DataFrame.unionByName, [
            work.stored(related.where(F.pmod("token", F.lit(parts)) == part).join(sets.select("set", "parity"), "set")
                        .repartition("token").sortWithinPartitions("token", "size", "set").mapInArrow(
                open_pairs(percent, partners), "token long, a long, b long"), f"open-{step}-{part}") for part in range(parts)])
        pairs = still_open.where("a IS NOT NULL").select("a", "b").distinct()
        pairs = work.stored(pairs.join(compared, ["a", "b"], "left_anti"), f"pairs-{step}")
        if not pairs.isEmpty():
            more = work.stored(overlaps(pairs, set_texts(work, texts, sets, pairs, f"texts-{step}"), k), f"more-{step}")
            work.drop(f"texts-{step}")
            compared = compared.unionByName(more)
            links = more.where(similar).select("a", "b")
            if not links.isEmpty():
                joined = connected_components(links.unionByName(
                    joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        unfinished = still_open.where("token IS NOT NULL").select("token")
        if unfinished.isEmpty():
            break
        # Links only join groups, so a list whose open pairs are all compared never has one again.
        lists = work.stored(related.drop("component").join(unfinished, "token", "left_semi"), f"lists-{step}")
        partners *= PARTNER_GROWTH
        work.drop(f"pairs-{step}", f"related-{step}", *(f"open-{step}-{part}" for part in range(parts)))
    grouped = members.join(joined.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    first = work.stored(grouped.where("size > 0").groupBy("component").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc").alias("first")).where("n > 1").drop("n"), "first")
    return work.result(grouped.join(first, "component", "left").select(
        ps.original_id(F.col("doc")).alias("doc_id"), F.col("size").alias("n_shingles"),
        ps.original_id(F.when(F.col("size") > 0, F.coalesce("first", "doc")).otherwise(F.col("doc"))).alias("component_id")),
        "groups")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), k=4, percent=85)
