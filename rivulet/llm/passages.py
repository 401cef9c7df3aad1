"""Candidate passages for the search of long repeats, and the removal of those found.

Two equal runs of ``length`` units (bytes or words) share every shorter run inside them, so
also the one with the least hash: their core. Runs with the same core that start side by
side in a text form one stretch. A run can repeat only where its core repeats, so stretches
whose core occurs once drop out before any text is moved, and stretches with equal content
are held once. No repeat is lost: the rule looks at nothing but a run's own content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm import textblocks as tb

#: A stretch of a text that repeats itself is cut after so many runs.
LONGEST_STRETCH = 4096

#: Stands for a missing document id: such rows count as one document, the last.
LAST_DOC = (1 << 63) - 1


def byte_units(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block as hash values, and the bytes before each text."""
    return tb.BYTE_VALUES[block.data], block.offsets


def word_units(block: tb.Block) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block as hash values, and the words before each text."""
    starts, ends, counts = tb.word_bounds(block)
    return tb.word_hashes(block, starts, ends), counts


def stretches(values: np.ndarray, before: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """The stretches of all runs of ``length`` units: text, first run within the text, number
    of runs, places of the core (more than one only where a text repeats itself), core hash,
    content hash."""
    n = len(values) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 6
    sums = tb.prefix_sums(values)
    up_to = len(values) - core + 1
    cores = tb.mix((sums[core:] - sums[:up_to]) * tb.powers(up_to)[1])
    least = tb.window_minima(cores, length - core + 1)
    inside = np.zeros(n + 1, np.int8)
    texts = np.flatnonzero(np.diff(before) >= length)
    np.add.at(inside, before[texts], 1)
    np.add.at(inside, before[texts + 1] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8)[:n].astype(bool)
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[before[texts]] = True
    first = np.flatnonzero(new)
    edge = np.flatnonzero(inside & np.concatenate((new[1:] | ~inside[1:], [True]))) + 1
    runs = edge - first
    if len(runs) and runs.max() > LONGEST_STRETCH:
        pieces = -(-runs // LONGEST_STRETCH)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        edge = np.repeat(edge, pieces)
        first = np.repeat(first, pieces) + piece * LONGEST_STRETCH
        runs = np.minimum(edge - first, LONGEST_STRETCH)
    text = np.searchsorted(before, first, "right") - 1
    # While the least core stays equal, its place moves on just when a run starts with it.
    moves = np.concatenate(([0], np.cumsum(cores[:n - 1] == least[:-1])))
    places = 1 + moves[first + runs - 1] - moves[first]
    content = tb.run_hashes(sums, first, first + runs + length - 1)
    return text, first - before[text], runs, places, least[first].view(np.int64), content.view(np.int64)


def keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``version`` (hash of the text: tells rows of one id apart) and ``text``."""
    return documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_DOC)).alias("doc"),
                            F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))


def original_id(doc: Column) -> Column:
    return F.nullif(doc, F.lit(LAST_DOC))


def find_stretches(texts: DataFrame, units: Callable, length: int, core: int) -> DataFrame:
    """The stretches of every text of ``texts``, whose last column is the text; its other
    columns are carried along. Adds ``first``, ``runs``, ``places``, ``core`` and ``content``."""
    carried = texts.schema.fields[:-1]
    added = ("first", "runs", "places", "core", "content")
    schema = T.StructType([*carried, *(T.StructField(c, T.LongType()) for c in added)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(batch.num_columns - 1)):
                text, *found = stretches(*units(block), length, core)
                if len(text):
                    rows = pa.array(text + block.first)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(i).take(rows) for i in range(len(carried))), *map(pa.array, found)],
                        names=schema.names)

    return texts.mapInArrow(find, schema)


def with_repeated_core(rows: DataFrame) -> DataFrame:
    """The stretches whose core has more than one place. Only cores are counted, before they meet
    their rows; a frequent core's rows stay spread over the tasks of a skewed join."""
    repeated = rows.groupBy("core").agg(F.sum("places").alias("n")).where("n > 1").select("core")
    return rows.join(repeated.hint("shuffle_hash"), "core", "left_semi")


def with_lists(texts: DataFrame, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Texts with the ``rows`` of their document, gathered in one array column per name; a
    document's rows are bounded by its text."""
    lists = rows.groupBy("doc", "version").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return (texts.join(lists.hint("shuffle_hash"), ["doc", "version"], how)
            .select("doc", "text", *(F.col("rows")[c].alias(c) for c in columns)))


def list_values(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column of integer lists, and the list (row) each stands in."""
    column = batch.column(name)
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return np.repeat(np.arange(len(column)), lengths), np.asarray(column.flatten())


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` units lie in any of the spans."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0
