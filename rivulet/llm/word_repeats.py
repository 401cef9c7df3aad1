"""Removal of word passages that an earlier document already holds.

Suffixes (a text from one of its words on) are split by prefixes of varying length into
groups that one task can hold; each group's suffixes, sorted, form a subtree of the corpus's
suffix tree. An inner node as deep as the wanted length is a repeat: every leaf below it
starts with the same words, and the leaf of the earliest document is the one that stays.

Suffixes enter only where a repeat is possible (see ``passages``), cut at the wanted length,
since nothing deeper changes what is removed.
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

#: Suffixes that one group may hold; a larger group is split by a longer prefix.
GROUP_LIMIT = 20_000


def suffix_rows(wanted: DataFrame, length: int, prefixes: tuple[int, ...]) -> DataFrame:
    """One row per suffix of the wanted stretches: its stretch, offset, document, words, and a
    hash of its first 4, 8, ... words."""
    names = [f"prefix{p}" for p in prefixes]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_of, firsts = ps.list_values(batch, "first")
            runs, content = (ps.list_values(batch, c)[1] for c in ("runs", "content"))
            docs = np.asarray(batch.column("doc"))
            for block in tb.blocks(batch.column("text")):
                here = slice(*np.searchsorted(row_of, (block.first, block.first + len(block))))
                n = runs[here]
                if not len(n):
                    continue
                starts, ends, counts = tb.word_bounds(block)
                offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                text = np.repeat(row_of[here], n)
                word = counts[text - block.first] + np.repeat(firsts[here], n) + offset
                sums = tb.prefix_sums(tb.word_hashes(block, starts, ends))
                data = block.data.tobytes()
                suffixes = [data[a:b] for a, b in zip(starts[word].tolist(), ends[word + length - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(content[here], n)), pa.array(offset), pa.array(docs[text]),
                     pa.array([b" ".join(s.split()) for s in suffixes], pa.binary()),
                     *(pa.array(tb.run_hashes(sums, word, word + p).view(np.int64)) for p in prefixes)],
                    names=["content", "offset", "doc", "suffix", *names])

    return wanted.mapInArrow(cut, "content long, offset long, doc long, suffix binary, "
                             + ", ".join(f"{n} long" for n in names))


def deep_nodes(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk sorted suffixes, group by group. Neighbours that agree in all their words lie below
    one deep node; leaves of a later document than the node's first are repeats."""
    leaves: list[tuple[int, int, int]] = []
    last, found = None, []

    def close() -> None:
        if len(leaves) > 1:
            first = min(doc for doc, _, _ in leaves)
            found.extend((content, offset) for doc, content, offset in leaves if doc > first)
        leaves.clear()

    for batch in groups:
        columns = (batch.column(c).to_pylist() for c in ("suffix", "doc", "content", "offset"))
        for suffix, *leaf in zip(*columns):
            if suffix != last:
                close()
                last = suffix
            leaves.append(tuple(leaf))
        if found:
            yield repeats_batch(found)
            found.clear()
    close()
    if found:
        yield repeats_batch(found)


def repeats_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    content, offset = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(content, pa.int64()), pa.array(offset, pa.int64())],
                                      names=["content", "offset"])


def repeated_suffixes(work: Workspace, suffixes: DataFrame, prefixes: tuple[int, ...], group_limit: int) -> DataFrame:
    """``content`` and ``offset`` of the suffixes that also start in an earlier document."""
    short, longer = (f"prefix{p}" for p in prefixes)

    def too_many(rows: DataFrame, prefix: str) -> DataFrame:
        counts = rows.groupBy(prefix).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_limit)
        return work.stored(counts.select(prefix), f"frequent-{prefix}")

    # Few prefixes are too frequent. As written tables their size is known, so Spark moves them
    # to the suffixes while they are small, and each suffix is shuffled once, to its group.
    large = too_many(suffixes, short)
    very_large = too_many(suffixes.join(large, short, "left_semi"), longer)
    split = suffixes.join(large.withColumn("split", F.lit(True)), short, "left")
    groups = split.join(very_large, longer, "left_anti").withColumn(
        "group", F.when(F.col("split"), F.col(longer)).otherwise(F.col(short)))
    in_subtrees = (groups.select("group", "suffix", "doc", "content", "offset").repartition("group")
                   .sortWithinPartitions("group", "suffix").drop("group")
                   .mapInArrow(deep_nodes, "content long, offset long"))
    if very_large.isEmpty():
        return in_subtrees
    # Where even the longer prefix is too frequent, the prefix is the whole suffix: its group is
    # a single deep node, whose first document a partial aggregate finds.
    whole = suffixes.join(very_large, longer, "left_semi").select("suffix", "doc", "content", "offset")
    first = whole.groupBy("suffix").agg(F.min("doc").alias("first_doc"))
    return in_subtrees.unionByName(
        whole.join(first, "suffix").where("doc > first_doc").select("content", "offset"))


def remove_spans(texts: DataFrame) -> DataFrame:
    """Drop the words of the spans (``start``, ``size``) from each text; kept words are joined
    by one space."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_of, first = ps.list_values(batch, "start")
            size = ps.list_values(batch, "size")[1]
            for block in tb.blocks(batch.column("text")):
                starts, ends, counts = tb.word_bounds(block)
                here = slice(*np.searchsorted(row_of, (block.first, block.first + len(block))))
                at = counts[row_of[here] - block.first] + first[here]
                kept = ~ps.covered(len(starts), at, at + size[here])
                total = np.concatenate(([0], np.cumsum(kept)))[counts]
                word = np.flatnonzero(kept)
                until = ends[word] + 1
                last = total[1:][np.diff(total) > 0] - 1
                until[last] -= 1
                data = np.append(block.data, np.uint8(0x20))
                data[tb.SPACES[data]] = 0x20
                keep = ps.covered(len(data), starts[word], until)
                offsets = np.concatenate(([0], np.cumsum(keep)))[block.offsets]
                n = len(block)
                kept_text = pa.StringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int32)),
                                                        pa.py_buffer(data[keep]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(block.first, n), pa.array(np.diff(counts)),
                     pa.array(np.diff(counts) - np.diff(total)), kept_text],
                    names=["doc", "n_words", "n_removed", "kept"])

    return texts.mapInArrow(remove, "doc long, n_words long, n_removed long, kept string")


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 13, core: int = 5, prefixes: tuple[int, int] = (4, 8),
                             group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start in a document
    with a smaller id. All passages are judged on the texts as given.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by
    one space), one row per input row. Words are split at ASCII white space and compared
    unchanged. A null or empty text has no words and keeps an empty text. Rows with one id count
    as one document, so they never remove each other's words; rows without an id count as the
    last document. Other columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(documents.sparkSession, "word-repeats")
    texts = ps.keyed(documents, id_col, text_col)
    found = work.stored(ps.with_repeated_core(
        ps.find_stretches(texts, ps.word_units, length, core)), "stretches")
    first = work.stored(found.groupBy("core", "content").agg(
        F.min(F.struct("doc", "version", "first", "runs")).alias("at")).select(
        "core", "content", F.lit(1).alias("places"), "at.*"), "first")
    wanted = ps.with_lists(texts, ps.with_repeated_core(first), ["first", "runs", "content"], "inner")
    suffixes = work.stored(suffix_rows(wanted, length, prefixes), "suffixes")
    repeated = repeated_suffixes(work, suffixes, prefixes, group_limit).groupBy("content").agg(
        F.collect_list("offset").alias("offsets"))
    leading = work.stored(first.select("content", F.col("doc").alias("first_doc")).join(repeated, "content", "left"),
                          "leading")
    work.drop("suffixes")
    # A later document loses the whole stretch, the first one only what still earlier ones hold.
    size = F.lit(length).cast("long")
    spans = F.when(F.col("doc") > F.col("first_doc"), F.array(F.struct(
        F.col("first").alias("start"), (F.col("runs") + size - 1).alias("size")))).otherwise(
        F.transform("offsets", lambda o: F.struct((F.col("first") + o).alias("start"), size.alias("size"))))
    spans = work.stored(found.select("doc", "version", "first", "runs", "content").join(leading, "content").select(
        "doc", "version", F.inline(spans)), "spans")
    work.drop("stretches", "first", "leading")
    removed = remove_spans(ps.with_lists(texts, spans, ["start", "size"], "left"))
    return removed.select(ps.original_id(F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept")


def deduplicated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier document holds, as counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
