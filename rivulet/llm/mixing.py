"""Mixing document sources to target weights by pivotal dependent rounding.

A source's target asks for the same fractional number of copies of each of its documents.
Whole copies are given to all; the fraction is rounded so that the source's words stay what
they are: of two documents with a fractional copy, mass moves at random from one to the other
until one of them has all or nothing. Documents are rounded in small groups, each of which
leaves one document undecided at most, and those meet again in groups, level by level. The
words taken from a source so differ from its target by less than one document.

Everything runs as DataFrame expressions; random choices are hashes, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace
from rivulet.operators.ranking import row_positions

#: Documents rounded together at each level of the tree.
GROUP_ROWS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float, work: Workspace) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target``: ``share`` of all sizes split by weight; a target
    stops at ``most`` times its source's size and the excess is shared by weight again."""
    sums = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                       F.count(F.lit(1)).alias("documents"))
    ranked = row_positions(work.stored(sums, "sums"), [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = work.stored(ranked.select("source", "source_size", "documents", weight.alias("weight"),
                                        (F.col("source_size") * F.lit(float(most))).alias("limit")), "sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * float(share)
    level, stopped = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        got = sources.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight"))),
                          F.count(F.when(full, 1))).first()
        if got[1] is None or got[2] == stopped:
            break
        level, stopped = (total - (got[0] or 0.0)) / got[1], got[2]
    target = F.least(F.col("limit"), F.col("weight") * level)
    return sources.select("source", "source_size", "documents", target.alias("target"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def chance(*columns: Column) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def round_group(items: Column, seed: int) -> Column:
    """Fold documents ``(row, mass, part)`` into ``done`` (with 0 or 1 copy) and ``held`` (the one
    still fractional, or null). ``part`` times ``mass`` summed over all of them never changes."""
    def meet(state: Column, b: Column) -> Column:
        a = state["held"]
        # What b can give to a, and a to b, before one of them has all or nothing.
        to_a = F.least(a["mass"] * (1 - a["part"]), b["mass"] * b["part"])
        to_b = F.least(a["mass"] * a["part"], b["mass"] * (1 - b["part"]))

        def moved(m: Column) -> Column:
            up = chance(a["row"], b["row"], F.lit(seed)) * (m["to_a"] + m["to_b"]) < m["to_b"]
            return let(F.when(up, m["to_a"]).otherwise(-m["to_b"]), lambda x: F.struct(
                with_part(a, a["part"] + x / a["mass"]).alias("a"), with_part(b, b["part"] - x / b["mass"]).alias("b")))

        pair = let(F.struct(to_a.alias("to_a"), to_b.alias("to_b")), moved)
        return F.when(a.isNull(), F.struct(state["done"].alias("done"), b.alias("held"))).otherwise(
            let(pair, lambda p: F.struct(
                F.concat(state["done"], F.filter(F.array(p["a"], p["b"]), lambda x: ~fractional(x))).alias("done"),
                F.get(F.filter(F.array(p["a"], p["b"]), fractional), F.lit(0)).alias("held"))))

    none = F.filter(items, lambda _: F.lit(False))
    return F.aggregate(items, F.struct(none.alias("done"), F.get(none, F.lit(0)).alias("held")), meet)


def with_part(item: Column, part: Column) -> Column:
    near = F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)
    return F.struct(item["row"].alias("row"), item["mass"].alias("mass"), near.alias("part"))


def fractional(item: Column) -> Column:
    return (item["part"] > 0) & (item["part"] < 1)


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Choose how often each document enters a mix of ``share`` times the corpus's words.

    Sources in code-point order (a missing source last) have the given weights, repeating; no
    source is taken more than ``most`` times. Returns ``doc_id``, ``source``, ``version`` (hash of
    the text), ``size`` (words), ``source_size``, ``target`` (of the source) and ``copies``, one row
    per input row. Rows equal in id, source and text are drawn together. Documents without words
    have no copies. Other columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(documents.sparkSession, "mixing")
    sizes = work.stored(documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("version"),
        word_count(F.col(text_col)).alias("size")).groupBy("doc_id", "source", "version", "size").agg(
        F.count(F.lit(1)).alias("n")), "sizes")
    targets = work.stored(source_targets(sizes, weights, share, most, work), "targets").withColumnRenamed("source", "of")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("copies", copies)
    row = F.struct("doc_id", "source", "version", "size", "n", "source_size", "target",
                   F.floor(F.col("copies") + 1e-9).alias("whole"))
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    items = rows.select("source", F.pmod(F.xxhash64("doc_id", "version"), groups).alias("group"), F.struct(
        row.alias("row"), (F.col("size") * F.col("n")).cast("double").alias("mass"),
        F.greatest(F.col("copies") - F.floor(F.col("copies") + 1e-9), F.lit(0.0)).alias("part")).alias("item"))
    open_items = F.col("item.part").between(1e-9, 1 - 1e-9) & (F.col("item.mass") > 0)
    done = [items.where(~open_items).select("item.row", F.lit(0.0).alias("part"))]
    held = items.where(open_items)
    left = -(-(targets.agg(F.max("documents")).first()[0] or 0) // GROUP_ROWS)
    level = 0
    while True:
        met = work.stored(held.groupBy("source", "group").agg(
            round_group(F.array_sort(F.collect_list("item")), level).alias("met")).select("source", "group", "met.*"),
            f"level-{level}")
        done.append(met.select(F.explode("done").alias("item")).select("item.row", "item.part"))
        held = met.where("held IS NOT NULL").select(
            "source", F.floor(F.col("group") / GROUP_ROWS).alias("group"), F.col("held").alias("item"))
        if left <= 1:
            break
        left, level = -(-left // GROUP_ROWS), level + 1
    last = (chance(F.col("item.row"), F.lit(-1)) < F.col("item.part")).cast("double")
    done.append(held.select("item.row", last.alias("part")))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    taken = F.when(F.col("row.size") > 0, F.col("row.whole") + F.col("part").cast("long")).otherwise(0)
    return result.select("row.*", taken.cast("int").alias("copies"), F.explode(F.array_repeat(F.lit(0), F.col("row.n").cast("int")))
                         ).select("doc_id", "source", "version", "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the words that the mix takes from each."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
