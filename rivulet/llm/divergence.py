"""How far the sources of a language differ in their words, and in which ones.

Tasks count words without splitting texts into strings: an Arrow batch's texts lie in one buffer,
pointers to the starts of its words are sorted by what they point at, eight bytes at a time, and
every run of equal words is a count. Spark adds up the counts of all batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.textblocks import LOWER, blocks, word_bounds
from rivulet.llm.workspace import Workspace

#: Texts whose words are sorted together, in bytes.
SHARD_BYTES = 1 << 22
#: A source's share of a word is its count plus this, of all such counts, in billionths.
SMOOTHING = 5
SCALE = 1_000_000_000
#: Values that the comparison of sources holds at a time.
CELLS = 1 << 21

#: Bytes that are no part of a word: ASCII other than letters.
BETWEEN = np.zeros(256, bool)
BETWEEN[:0x80] = True
BETWEEN[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def word_ranks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers to words in the order of the words, and the rank of each: equal words share one.

    One key of eight bytes is sorted at a time. Only words that are still equal and go on are
    sorted by the next key, within their run. Words hold no zero bytes: those pad their last key.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    keys = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(data) + 1,), (1,))
    order, rank = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        words = order[tied]
        left = np.clip(ends[words] - starts[words] - depth, 0, 8).astype(np.uint64)
        key = keys[np.minimum(starts[words] + depth, len(data))].astype(np.uint64)
        key = np.where(left > 0, key >> (np.uint64(64) - np.uint64(8) * np.maximum(left, 1)) << (
            np.uint64(64) - np.uint64(8) * np.maximum(left, 1)), np.uint64(0))
        by_key = np.lexsort((key, rank[tied])) if depth else np.argsort(key)
        order[tied] = words[by_key]
        runs, key = rank[tied], key[by_key]
        first = np.concatenate(([True], (runs[1:] != runs[:-1]) | (key[1:] != key[:-1])))
        # A run's rank is the place of its first word, so ranks stay in order as runs are split.
        rank[tied] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        depth += 8
        alone = first & np.append(first[1:], True)
        # A word that fills its key may still be equal to the start of longer ones.
        tied = tied[~alone & (ends[order[tied]] - starts[order[tied]] >= depth)]
    return order, rank


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The runs of bytes from ``starts`` to ``ends`` as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``source``, ``term`` and how often and in how many texts of a shard it occurs."""
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
        groups = codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy()
        order = np.argsort(groups, kind="stable")
        groups = groups[order]
        for block in blocks(batch.column("text").take(pa.array(order)), SHARD_BYTES):
            starts, ends, before = word_bounds(block, BETWEEN)
            if not len(starts):
                continue
            data = LOWER[block.data]
            pointers, ranks = word_ranks(data, starts, ends)
            texts = np.repeat(np.arange(len(block)), np.diff(before))
            # Texts are in the order of their groups, so one sort brings a word's groups and texts together.
            found = np.sort(ranks * len(block) + texts[pointers])
            new_text = np.concatenate(([True], found[1:] != found[:-1]))
            ranks, group = found // len(block), groups[block.first + found % len(block)]
            first = np.flatnonzero(np.concatenate(([True], (ranks[1:] != ranks[:-1]) | (group[1:] != group[:-1]))))
            words, group = pointers[ranks[first]], group[first]
            names = [codes[0].dictionary.take(pa.array(group // len(codes[1].dictionary))),
                     codes[1].dictionary.take(pa.array(group % len(codes[1].dictionary)))]
            yield pa.RecordBatch.from_arrays(
                [*names, pc.cast(substrings(data, starts[words], ends[words]), pa.string()),
                 pa.array(np.diff(np.append(first, len(found)))), pa.array(np.add.reduceat(new_text.astype(np.int64), first))],
                ["lang", "source", "term", "n", "texts"])


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences between every two sources of a language, added up over the words of a batch."""
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            shares = batch.column("shares").filter(pc.equal(lang.indices, code))
            n = len(shares[0])
            shares = shares.flatten().to_numpy().reshape(-1, n)
            for a in range(n):
                apart = sum(np.abs(part - part[:, a:a + 1]).sum(axis=0) for part in np.array_split(
                    shares, max(1, shares.size // CELLS)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n, pa.string()), pa.array(np.full(n, a, np.int32)),
                     pa.array(np.arange(n, dtype=np.int32)), pa.array(apart)], ["lang", "a", "b", "value"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """A word's share among all counts, each raised by the smoothing, as a whole number from 1."""
    above = (count + SMOOTHING).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(19,0)")) + 1


def source_divergence(documents: DataFrame, min_texts: int = 30, top: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source in ``documents``
    (``text``, ``lang``, ``source``).

    Words that fewer than ``min_texts`` texts of a language hold are left out. In part "pair", ``item``
    is another source of the language and ``value`` the sum of differences between their shares of
    every word, in billionths; 0 if there are no words. In part "term", it is one of the ``top`` words
    of which the source has a larger share than its language, and ``value`` by how much. Ranks start
    with the largest value; ties go by ``item``.

    Nulls read as empty: such texts have no words, and an empty language or source is one like any
    other. Repeated rows count again, other columns are ignored, an empty table gives no rows.
    """
    work = Workspace(documents.sparkSession, "divergence")
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count_words, "lang string, source string, term string, n bigint, texts bigint").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    # A word's window holds one row for each source.
    of_word = Window.partitionBy("lang", "term")
    counts = work.stored(counted.withColumn("all_n", F.sum("n").over(of_word)).withColumn(
        "all_texts", F.sum("texts").over(of_word)).where(F.col("all_texts") >= min_texts).drop("texts", "all_texts"), "counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("all_total"))
    langs = work.stored(groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
                        .join(terms, "lang", "left").fillna(0, ["terms", "all_total"]), "langs")

    words = counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
    shares = words.join(langs, "lang").select("lang", F.transform("sources", lambda s: share(
        F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0)), s["total"], F.col("terms"))).alias("shares"))
    apart = shares.mapInArrow(compare_sources, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    pairs = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one")).select(
        "lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).where("a <> b")
    pairs = pairs.join(apart, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    excess = share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("all_n"), F.col("all_total"), F.col("terms"))
    high = counts.join(totals, ["lang", "source"]).join(langs.select("lang", "terms", "all_total"), "lang").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(
        high.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))


def diverging_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
