"""Positions and ranks that stay distributed.

A window without ``partitionBy`` runs in one task, and a window partitioned by a hot
key puts that whole group into one task. Here rows are range-partitioned on
(group, order) instead, so a large group spreads over many tasks; each task numbers
its rows locally, and a small table of per-task counts turns local numbers into
positions within the group (the offsets have one row per task and group it touches).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition index above bit 33, row index below


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def row_positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                  name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group`` in ``order``.

    ``order`` must be a total order within a group (end it with a unique key) for the
    result to be deterministic. An empty ``group`` numbers the whole table. Null group
    values form their own group.
    """
    n = _num_partitions(df, partitions)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_rk_id", F.monotonically_increasing_id())
              .withColumn("_rk_part", F.shiftright(F.col("_rk_id"), _LOCAL_BITS))
              .withColumn("_rk_local", F.col("_rk_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .drop("_rk_id"))
    # Range boundaries are sampled anew each time the rows are read, so they are stored once.
    tagged = materialize(tagged)
    counts = tagged.groupBy("_rk_part", *group).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_local").alias("_rk_first"))
    before = Window.partitionBy(*group).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_rk_part").alias("_rk_opart"),
        *[F.col(g).alias(f"_rk_g{i}") for i, g in enumerate(group)],
        F.col("_rk_first"),
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_before"))
    cond = [tagged["_rk_part"] == offsets["_rk_opart"]]
    cond += [tagged[g].eqNullSafe(offsets[f"_rk_g{i}"]) for i, g in enumerate(group)]
    joined = tagged.join(offsets, cond, "inner")
    position = F.col("_rk_before") + F.col("_rk_local") - F.col("_rk_first") + F.lit(1)
    return joined.select(*[tagged[c] for c in df.columns], position.alias(name))


def dense_rank_by(df: DataFrame, value: str, descending: bool = True, name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the dense rank of ``value`` over the whole table (equal values share a rank).

    Only the distinct values are ranked, then joined back, so the ranking step is as
    small as the number of distinct values.
    """
    values = df.select(F.col(value).alias("_rk_value")).distinct()
    order = F.col("_rk_value").desc_nulls_last() if descending else F.col("_rk_value").asc_nulls_last()
    ranked = row_positions(values, [order], name=name, partitions=partitions)
    return df.join(ranked, df[value].eqNullSafe(ranked["_rk_value"]), "inner").select(
        *[df[c] for c in df.columns], ranked[name])


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a distributed top-k, then
    numbering of at most ``k`` rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
