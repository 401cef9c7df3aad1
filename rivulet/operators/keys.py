"""Transfer keys: dense integers for objects, and rewriting references between key kinds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import row_positions
from rivulet.session import materialize


def assign_surrogate_keys(tables: Mapping[str, DataFrame], key: str = "obj_id",
                          key_type: str = "string", role: str | None = None) -> DataFrame:
    """Key map ``(root_class, <key>, t_id)``: dense integers from 0 across all tables.

    One key per distinct ``(root_class, key)`` (and ``role`` when given), ordered by
    root class then key; null keys get none. The numbering is a distributed global
    position, so the map does not depend on partitioning or row order.
    """
    parts = []
    for name, df in tables.items():
        cols = [F.lit(name).alias("root_class"), F.col(key).cast(key_type).alias(key)]
        if role:
            cols.append(F.col(role))
        parts.append(df.select(*cols).where(F.col(key).isNotNull()))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    # Numbering reads its input twice (positions, then per-task counts): store the
    # distinct keys once so the source tables are scanned once.
    distinct = materialize(union.distinct())
    order = [F.col("root_class").asc(), F.col(key).asc()] + ([F.col(role).asc()] if role else [])
    ranked = row_positions(distinct, order, name="_pos")
    out = [F.col("root_class"), F.col(key)] + ([F.col(role)] if role else [])
    return ranked.select(*out, (F.col("_pos") - F.lit(1)).cast("bigint").alias("t_id"))


def refs_to_surrogates(df: DataFrame, fks: Mapping[str, str], keys: DataFrame, target_class: str,
                       suffix: str = "_tid") -> tuple[DataFrame, DataFrame]:
    """Rewrite references ``fk -> out`` to the target's ``t_id``.

    Returns ``(rows, issues)``: null stays null; a reference with no target gives null
    and one issue row ``(class_name, obj_id, column, value)``.
    """
    target = keys.where(F.col("root_class") == F.lit(target_class)).select("obj_id", "t_id")
    out = df
    for fk, name in fks.items():
        look = target.select(F.col("obj_id").alias(f"_k_{fk}"), F.col("t_id").alias(name))
        out = out.join(look, out[fk] == look[f"_k_{fk}"], "left").drop(f"_k_{fk}")
    issues = None
    for fk, name in fks.items():
        bad = out.where(F.col(fk).isNotNull() & F.col(name).isNull()).select(
            F.lit(target_class).alias("target_class"), F.col("obj_id"), F.lit(fk).alias("column"),
            F.col(fk).alias("value"))
        issues = bad if issues is None else issues.unionByName(bad)
    return out, issues


def refs_to_business_keys(df: DataFrame, tids: Mapping[str, str], keys: DataFrame,
                          target_class: str) -> DataFrame:
    """Inverse rewrite: ``t_id`` references back to business keys; unmatched give null."""
    target = keys.where(F.col("root_class") == F.lit(target_class)).select("obj_id", "t_id")
    out = df
    for tid, name in tids.items():
        look = target.select(F.col("t_id").alias(f"_t_{tid}"), F.col("obj_id").alias(name))
        out = out.join(look, out[tid] == look[f"_t_{tid}"], "left").drop(f"_t_{tid}")
    return out


def object_keys(tables: Mapping[str, DataFrame], key: str = "id", prefix: str = "ch",
                digits: int = 14) -> DataFrame:
    """Dense keys for integer-keyed objects plus exchange ids ``prefix`` + zero-padded ``t_id``."""
    keys = assign_surrogate_keys(tables, key=key, key_type="bigint")
    return keys.withColumn("obj_id", F.format_string(f"{prefix}%0{digits}d", F.col("t_id")))
