"""Class hierarchies stored one table per level, sharing the key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_hierarchy(levels: Sequence[tuple[DataFrame, Sequence[str]]], key: str = "obj_id") -> DataFrame:
    """Assemble a concrete class from its own table and its ancestors' tables.

    ``levels`` runs from the concrete class up, each with the columns it contributes.
    Inner joins on the exact key: a row missing at any level gives nothing.
    """
    (own, own_cols), *ancestors = levels
    out = own.select(key, *own_cols)
    for table, cols in ancestors:
        out = out.join(table.select(key, *cols), key, "inner")
    return out


def exclude_subclasses(parent: DataFrame, subs: Sequence[DataFrame], key: str = "obj_id") -> DataFrame:
    """Parent rows whose key is in none of the subclass tables (null keys match nothing)."""
    out = parent
    for sub in subs:
        out = out.join(sub.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return out


def resolve_concrete_type(base: DataFrame, subs: Mapping[str, DataFrame], key: str = "obj_id",
                          out: str = "t_type") -> DataFrame:
    """Add ``out``: the name of the first listed subclass table holding the key, else null."""
    tagged = None
    for rank, (name, sub) in enumerate(subs.items()):
        part = sub.select(key).where(F.col(key).isNotNull()).distinct().select(
            F.col(key).alias("_sub_key"), F.lit(rank).alias("_rank"), F.lit(name).alias("_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    first = tagged.groupBy("_sub_key").agg(F.min(F.struct("_rank", "_name")).alias("_first"))
    joined = base.join(first, base[key] == first["_sub_key"], "left")
    return joined.select(*[base[c] for c in base.columns], F.col("_first._name").alias(out))


def split_hierarchy(df: DataFrame, levels: Sequence[tuple[str, Sequence[str]]], key: str = "obj_id") -> DataFrame:
    """One row per inheritance level sharing the key: ``(level, key, attrs)``.

    ``attrs`` holds that level's columns as ``name=value`` joined by ";" (null as an
    empty value), so every level fits one schema.
    """
    out = None
    for level, cols in levels:
        pairs = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in cols]
        part = df.select(F.lit(level).alias("level"), F.col(key), F.concat_ws(";", *pairs).alias("attrs"))
        out = part if out is None else out.unionByName(part)
    return out


def split_to_tables(df: DataFrame, levels: Sequence[tuple[str, Sequence[str]]],
                    key: str = "obj_id") -> dict[str, DataFrame]:
    """Store wide rows as one typed table per level, sharing the key."""
    return {level: df.select(key, *cols) for level, cols in levels}
