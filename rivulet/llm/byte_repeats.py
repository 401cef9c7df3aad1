"""Removal of byte strings that occur more than once in a corpus.

Candidate passages (see ``passages``) that share a core are searched together. Each lot of
them gets a suffix array and its Burrows-Wheeler transform. Backward extension of intervals,
breadth first, then meets the boundaries between neighbouring suffixes in the order of their
common prefix's length; it stops at the wanted length, and the boundaries not met by then
separate suffixes that share at least so many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import passages as ps
from rivulet.llm import textblocks as tb
from rivulet.llm.workspace import Workspace

#: Bytes of passages that are indexed together.
LOT_BYTES = 1 << 20
#: Passages that may share a core; beyond that a longer core tells them apart.
GROUP_LIMIT = 2_000
#: Never occurs in UTF-8, so it ends passages.
END = 0xFF


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order, and the rank of each: sorted by eight bytes, then by
    doubled lengths where still equal."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    slot = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = slot
    done = 8
    open_slots = np.flatnonzero(~new | np.concatenate((~new[1:], [False])))
    while len(open_slots):
        suffix = order[open_slots]
        after = suffix + done
        # The end of the data sorts before any byte, so of two suffixes that reach it the shorter is first.
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + done + 1, n + done - after)
        both = (slot[open_slots] << np.int64(32)) + second
        by = np.argsort(both)
        both = both[by]
        order[open_slots] = suffix[by]
        new = np.concatenate(([True], both[1:] != both[:-1]))
        slot[open_slots] = np.maximum.accumulate(np.where(new, open_slots, 0))
        rank[order[open_slots]] = slot[open_slots]
        open_slots = open_slots[~new | np.concatenate((~new[1:], [False]))]
        done *= 2
    return order, rank


def shared_starts(data: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``data``, whether the ``length`` bytes from there also start elsewhere."""
    n = len(data)
    order, rank = suffix_array(data)
    back = rank[order - 1]  # where each suffix goes when the byte before it is put in front
    head = data[order]
    met = np.zeros(n + 1, bool)
    met[[0, n]] = True
    owner = np.zeros(n, np.int64)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        member = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        to = back[member]
        owner[to] = np.repeat(np.arange(len(low)), size)
        to.sort()
        of, byte = owner[to], head[to]
        split = np.flatnonzero((np.diff(to) != 1) | (np.diff(of) != 0) | (np.diff(byte) != 0)) + 1
        low, high = to[np.concatenate(([0], split))], to[np.concatenate((split - 1, [len(to) - 1]))] + 1
        fresh = ~met[high]
        low, high = low[fresh], high[fresh]
        met[high] = True
        if not len(low):
            break
    shared = np.empty(n, bool)
    shared[order] = ~met[:-1] | ~met[1:]
    return shared


def search_lots(length: int, lot_bytes: int):
    """Search passages, which come core by core, in lots of whole cores."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot: list[tuple[int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            for core, content, passage in zip(*(batch.column(c).to_pylist() for c in ("core", "content", "passage"))):
                if core != last and size >= lot_bytes:
                    yield repeats(lot, length)
                    lot, size = [], 0
                last = core
                lot.append((content, passage))
                size += len(passage) + 1
        if lot:
            yield repeats(lot, length)

    return search


def repeats(lot: list[tuple[int, bytes]], length: int) -> pa.RecordBatch:
    """``content``, ``offset`` and ``n``: sequences of repeated starts within each passage."""
    data = np.frombuffer(bytes([END]).join([*(p for _, p in lot), b""]), np.uint8)
    sizes = np.array([len(p) + 1 for _, p in lot])
    begin = np.cumsum(sizes) - sizes
    whole = ps.covered(len(data), begin, begin + sizes - length)
    shared = np.concatenate(([False], shared_starts(data, length) & whole, [False]))
    steps = np.diff(shared.astype(np.int8))
    start, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    passage = np.searchsorted(begin, start, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array([c for c, _ in lot], np.int64)[passage]), pa.array(start - begin[passage]),
         pa.array(end - start)], names=["content", "offset", "n"])


def cut_passages(wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted stretches, with their core and content hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_of, first = ps.list_values(batch, "first")
            runs, core, content = (ps.list_values(batch, c)[1] for c in ("runs", "core", "content"))
            for block in tb.blocks(batch.column("text")):
                here = slice(*np.searchsorted(row_of, (block.first, block.first + len(block))))
                start = block.offsets[row_of[here] - block.first] + first[here]
                data = block.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core[here]), pa.array(content[here]),
                     pa.array([data[a:b] for a, b in zip(start.tolist(), (start + runs[here] + length - 1).tolist())],
                              pa.binary())], names=["core", "content", "passage"])

    return wanted.mapInArrow(cut, "core long, content long, passage binary")


def repeated_starts(work: Workspace, passages: DataFrame, length: int, core: int, group_limit: int,
                    level: int = 0) -> DataFrame:
    """``content``, ``offset``, ``n``: the starts within each passage whose ``length`` bytes occur
    in two places of the given passages.

    A core shared by more than ``group_limit`` passages is too frequent for one task. Those
    passages are cut into stretches again, by a core half as much nearer to the full length;
    at the full length, equal content alone decides.
    """
    frequent = work.stored(passages.groupBy("core").agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") > group_limit).select("core"), f"frequent-{level}")
    found = (passages.join(frequent, "core", "left_anti").repartition("core").sortWithinPartitions("core")
             .mapInArrow(search_lots(length, LOT_BYTES), "content long, offset long, n long"))
    if frequent.isEmpty():
        return found
    many = passages.join(frequent, "core", "left_semi").select(F.col("content").alias("parent"), "passage")
    longer = core + (length - core + 1) // 2
    parts = work.stored(ps.with_repeated_core(
        ps.find_stretches(many, ps.byte_units, length, longer)), f"parts-{level}")
    contents = work.stored(parts.groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("places").alias("places"),
        F.min(F.struct("parent", "first", "runs")).alias("at")
    ).select("core", "content", "copies", "places", "at.*"), f"contents-{level}")
    decided = F.col("copies") > 1
    if longer == length:
        decided |= F.col("places") > 1
    found = found.unionByName(parts.join(contents.where(decided).select("content"), "content", "left_semi").select(
        F.col("parent").alias("content"), F.col("first").alias("offset"), F.col("runs").alias("n")))
    if longer == length:
        return found
    passage = F.substring("passage", F.col("first").cast("int") + 1, F.col("runs").cast("int") + length - 1)
    rest = work.stored(ps.with_repeated_core(contents).join(many, "parent").select(
        "core", "content", passage.alias("passage")), f"passages-{level}")
    deeper = repeated_starts(work, rest, length, longer, group_limit, level + 1)
    return found.unionByName(deeper.join(contents.where("copies = 1"), "content").select(
        F.col("parent").alias("content"), (F.col("first") + F.col("offset")).alias("offset"), "n"))


def remove_spans(texts: DataFrame) -> DataFrame:
    """Drop the bytes of the spans (``start``, ``size``) from each text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_of, first = ps.list_values(batch, "start")
            size = ps.list_values(batch, "size")[1]
            for block in tb.blocks(batch.column("text")):
                n = len(block)
                here = slice(*np.searchsorted(row_of, (block.first, block.first + n)))
                at = block.offsets[row_of[here] - block.first] + first[here]
                gone = ps.covered(len(block.data), at, at + size[here])
                total = np.concatenate(([0], np.cumsum(~gone)))[block.offsets]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = block.offsets[:-1][np.diff(block.offsets) > 0]
                begins[inner] = gone[inner]
                spans = np.concatenate(([0], np.cumsum(begins)))[block.offsets]
                kept = pa.Array.from_buffers(pa.binary(), n, [
                    None, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(block.data[~gone])])
                n_bytes = np.diff(block.offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(block.first, n), pa.array(n_bytes), pa.array(n_bytes - np.diff(total)),
                     pa.array(np.diff(spans)), kept], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                          core: int = 64, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else,
    in another text or the same; overlapping occurrences count. Strings are judged on the texts
    as given, as UTF-8, and never run across two texts.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes; a cut may fall inside a character), one row per input row. A
    null or empty text has no bytes. Repeated rows are repeats of each other, whatever their id.
    Other columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(documents.sparkSession, "byte-repeats")
    texts = ps.keyed(documents, id_col, text_col)
    found = work.stored(ps.with_repeated_core(ps.find_stretches(texts, ps.byte_units, length, core)), "stretches")
    contents = work.stored(found.groupBy("core", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("places").alias("places"),
        F.min(F.struct("doc", "version", "first", "runs")).alias("at")
    ).select("core", "content", "copies", "places", "at.*"), "contents")
    wanted = ps.with_lists(texts, ps.with_repeated_core(contents), ["first", "runs", "core", "content"], "inner")
    passages = work.stored(cut_passages(wanted, length), "passages")
    starts = repeated_starts(work, passages, length, core, group_limit)
    whole = found.join(contents.where("copies > 1").select("content"), "content", "left_semi").select(
        "doc", "version", F.col("first").alias("start"), (F.col("runs") + length - 1).alias("size"))
    parts = contents.where("copies = 1").join(starts, "content").select(
        "doc", "version", (F.col("first") + F.col("offset")).alias("start"), (F.col("n") + length - 1).alias("size"))
    spans = work.stored(whole.unionByName(parts), "spans")
    work.drop("stretches", "contents", "passages")
    removed = remove_spans(ps.with_lists(texts, spans, ["start", "size"], "left"))
    return removed.select(ps.original_id(F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur elsewhere, as counts and a digest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
