"""Merging deliveries into registers: current rows, upserts, link rows and change previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str = "obj_id", version: str = "last_modification") -> DataFrame:
    """Per key, the row with the greatest ``version``.

    Rows sharing key and version are copies, so any of them is the answer. The choice
    is one aggregation with a partial step, so repeated deliveries collapse before the
    shuffle and no group is gathered whole.
    """
    others = [c for c in df.columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])).alias("_best")
    agg = df.groupBy(key).agg(best)
    return agg.select(*[F.col(key) if c == key else
                        F.col("_best._v").alias(version) if c == version else
                        F.col(f"_best.{c}").alias(c) for c in df.columns])


def upsert(target: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys; for existing keys overwrite the mapped ``columns`` (nulls included).

    Columns not mapped keep the target's value. Nothing is deleted; merging the same
    input again changes nothing. A presence flag, not ``coalesce``, decides which side
    wins, so an incoming null does overwrite.
    """
    mapped = list(columns) if columns is not None else [c for c in incoming.columns if c != key]
    t = target.alias("t")
    i = incoming.select(key, *mapped).withColumn("_incoming", F.lit(True)).alias("i")
    joined = t.join(i, F.col(f"t.{key}") == F.col(f"i.{key}"), "full_outer")
    has_new = F.col("i._incoming").isNotNull()
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(F.col(f"i.{key}"), F.col(f"t.{key}")).alias(key))
        elif c in mapped:
            out.append(F.when(has_new, F.col(f"i.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def merge_links(links: DataFrame, incoming: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Link table plus the incoming pairs it lacks; a pair is never duplicated."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    new = incoming.select(*cols).where(complete).distinct()
    new = new.join(links.select(*cols), list(cols), "left_anti")
    return links.select(*cols).unionByName(new)


def preview_changes(target: DataFrame, incoming: DataFrame, key: str,
                    ignore: Sequence[str] = ()) -> DataFrame:
    """``(key, status)`` per incoming key: NEW, EXISTING (equal apart from ``ignore``) or MODIFIED.

    Values compare null-safely, so a null equals a null.
    """
    compared = [c for c in incoming.columns if c != key and c not in ignore]
    t = target.select(key, *compared).withColumn("_present", F.lit(True)).alias("t")
    i = incoming.alias("i")
    joined = i.join(t, F.col(f"i.{key}") == F.col(f"t.{key}"), "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"i.{c}").eqNullSafe(F.col(f"t.{c}"))
    status = (F.when(F.col("t._present").isNull(), F.lit("NEW"))
              .when(same, F.lit("EXISTING")).otherwise(F.lit("MODIFIED")))
    return joined.select(F.col(f"i.{key}").alias(key), status.alias("status"))


def reject_orphans(df: DataFrame, fk: str, parent: DataFrame, parent_key: str = "obj_id",
                   flag: str = "kept") -> DataFrame:
    """Add ``flag``: true when ``fk`` names an existing parent, false for null, empty or unknown.

    The distinct unknown values are found first (see
    :func:`rivulet.operators.selection.missing_values`), so the rows are flagged without
    being shuffled when few references dangle.
    """
    from rivulet.operators.selection import missing_values

    missing = missing_values(df, fk, parent, parent_key)
    joined = df.join(missing, df[fk] == missing["_v"], "left")
    kept = F.col(fk).isNotNull() & F.col("_missing").isNull()
    return joined.select(*[df[c] for c in df.columns], kept.alias(flag))


def merge_into(target: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str] | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """Upsert ``incoming`` into ``target`` and label each incoming key: ``(merged, status)``.

    ``incoming`` must hold one row per key. When its keys fit a broadcast (checked), the
    target is split map-side into rows the delivery touches and rows it does not: only
    the touched rows meet the delivery, and the rest pass through without a shuffle, so
    merging a small delivery into a large register moves little data. Otherwise both
    sides are joined in full. Either way the result equals :func:`upsert` and
    :func:`preview_changes`.
    """
    from rivulet.operators.codes import fits_broadcast

    keys = incoming.select(key)
    if fits_broadcast(keys):
        touched = target.join(F.broadcast(keys), key, "left_semi")
        untouched = target.join(F.broadcast(keys), key, "left_anti")
        merged = untouched.unionByName(upsert(touched, incoming, key, columns))
        return merged, preview_changes(touched, incoming, key)
    return upsert(target, incoming, key, columns), preview_changes(target, incoming, key)
