"""Code lists: decode codes to labels and encode labels to codes.

A code list is small and bounded by its model (tens to a few hundred entries per
list), so it is broadcast and the big side never shuffles for a lookup. The bound is
checked, not assumed: a list larger than :data:`MAX_BROADCAST_ROWS` is joined by a
shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest lookup table that is broadcast to every task.
MAX_BROADCAST_ROWS = 200_000
_checked: dict[tuple[int, int], bool] = {}


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` holds at most ``limit`` rows (:data:`MAX_BROADCAST_ROWS` by default):
    one bounded count per distinct plan and limit, remembered for the session."""
    limit = MAX_BROADCAST_ROWS if limit is None else limit
    key = (df.semanticHash(), limit)
    if key not in _checked:
        _checked[key] = df.limit(limit + 1).count() <= limit
    return _checked[key]


def bounded_broadcast(df: DataFrame, limit: int | None = None, whole: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``limit`` rows, else ``df`` itself.

    ``whole`` is a table with at least as many rows: if it fits, so do all of its parts, and one
    count is enough for them."""
    fits = (whole is not None and fits_broadcast(whole, limit)) or fits_broadcast(df, limit)
    return F.broadcast(df) if fits else df


def code_list(value_list: DataFrame, list_name: str, label: str = "value_de") -> DataFrame:
    """``(code, label)`` of one list; a code listed twice keeps its smallest label."""
    return (value_list.where(F.col("list_name") == F.lit(list_name))
            .groupBy("code").agg(F.min(label).alias("_label")))


def decode(df: DataFrame, col: str, value_list: DataFrame, list_name: str, out: str,
           label: str = "value_de") -> DataFrame:
    """Add ``out``: the label of ``col`` in the list; null or unknown codes give null."""
    codes = code_list(value_list, list_name, label).withColumnRenamed("code", "_code")
    joined = df.join(bounded_broadcast(codes, whole=value_list), df[col] == codes["_code"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_label").alias(out))


def label_lookup(value_list: DataFrame) -> DataFrame:
    """Label-to-code map: each distinct ``(list_name, label)`` with the smallest code it names.

    Labels compare exactly: case, blanks and Unicode form all matter.
    """
    return (value_list.where(F.col("value_de").isNotNull())
            .groupBy("list_name", F.col("value_de").alias("label"))
            .agg(F.min("code").alias("code")))


def encode(df: DataFrame, col: str, lookup: DataFrame, list_name: str, out: str) -> DataFrame:
    """Add ``out``: the code of label ``col`` in list ``list_name``; unknown labels give null."""
    codes = lookup.where(F.col("list_name") == F.lit(list_name)).select(
        F.col("label").alias("_label"), F.col("code").alias("_code"))
    joined = df.join(bounded_broadcast(codes, whole=lookup), df[col] == codes["_label"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col("_code").alias(out))


def unknown_labels(df: DataFrame, col: str, lookup: DataFrame, list_name: str, class_name: str,
                   key: str = "obj_id") -> DataFrame:
    """Issue rows for labels that no code of the list carries."""
    codes = lookup.where(F.col("list_name") == F.lit(list_name)).select(F.col("label").alias(col))
    missing = df.where(F.col(col).isNotNull()).join(bounded_broadcast(codes, whole=lookup), col, "left_anti")
    return missing.select(
        F.lit("warning").alias("severity"), F.lit(class_name).alias("class_name"),
        F.col(key).cast("string").alias("obj_id"), F.lit(col).alias("column"),
        F.lit("unknown_label").alias("rule"),
        F.concat(F.lit(f"no code of {list_name} has the label "), F.col(col)).alias("message"))
