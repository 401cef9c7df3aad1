"""Column mapping between application and exchange tables: one ``select`` per class.

A mapping names each target column and how it is computed: a source column name, a
Column expression, or a constant. Target columns of the schema that the mapping does not
name come out as typed nulls, so every class matches its declared schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Const:
    """A constant target value (``Const("unknown")``), as opposed to a source column name."""

    def __init__(self, value):
        self.value = value


def map_columns(df: DataFrame, mapping: Mapping[str, str | Column | Const],
                schema: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Rename, drop and compute columns in one projection.

    ``schema`` lists ``(name, type)`` of the target in order; columns it holds that the
    mapping lacks are typed nulls, and every column is cast to its declared type. Without
    a schema the mapping's order is kept and no cast is made.
    """
    def expr(spec) -> Column:
        if isinstance(spec, Const):
            return F.lit(spec.value)
        if isinstance(spec, str):
            return F.col(spec)
        return spec

    if schema is None:
        return df.select(*[expr(spec).alias(name) for name, spec in mapping.items()])
    cols = []
    for name, kind in schema:
        value = expr(mapping[name]) if name in mapping else F.lit(None)
        cols.append(value.cast(kind).alias(name))
    return df.select(*cols)


def fan_out(df: DataFrame, targets: Mapping[str, tuple[Column | None, Mapping[str, str | Column | Const]]]
            ) -> dict[str, DataFrame]:
    """One input row feeds several classes: ``targets`` maps a class to ``(condition, mapping)``.

    A null condition takes every row. The input is read once per class; persist or
    checkpoint it first when it is expensive.
    """
    out = {}
    for name, (condition, mapping) in targets.items():
        rows = df if condition is None else df.where(condition)
        out[name] = map_columns(rows, mapping)
    return out


def assign_baskets(dataset: Mapping[str, DataFrame], baskets: Mapping[str, int], default: int | None = None,
                   column: str = "t_basket") -> dict[str, DataFrame]:
    """Tag every row of each class with its topic's basket number."""
    out = {}
    for name, df in dataset.items():
        basket = baskets.get(name, default)
        out[name] = df.withColumn(column, F.lit(basket).cast("int"))
    return out


def repair_rows(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """Bulk conditional fixes: each rule ``(column, condition, value)`` sets ``column`` to
    ``value`` where ``condition`` holds; rules apply in order, each seeing the earlier ones."""
    out = df
    for column, condition, value in rules:
        out = out.withColumn(column, F.when(F.coalesce(condition, F.lit(False)), value).otherwise(F.col(column)))
    return out


def delete_rows(df: DataFrame, keys: DataFrame, key: str = "obj_id") -> DataFrame:
    """Rows of ``df`` whose key is not listed in ``keys``."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")
