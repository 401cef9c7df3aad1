"""Balanced shards that keep linked documents together, by label propagation under quotas.

Documents are linked through hubs (here: equal texts), never pairwise. Every document starts
in a shard of its own hash. In each round a hub's documents look where most of them are, among
the shards with room, and move there as far as the quota goes; if none of them is in such a
shard, the hub's hash names one. The rest fills the shards up hub by hub, so their counts differ
by one at most.

Everything runs as DataFrame expressions; the driver sees a few numbers per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace

#: Steps in which a quota is given out in one round.
QUOTA_STEPS = 1024
#: Rows that are numbered together.
NUMBERED_ROWS = 20_000


def numbered(rows: DataFrame, group: str, total: int) -> DataFrame:
    """Add ``position``: gapless numbers from 0 within ``group``, whatever its size, in which linked
    rows (``members`` of one ``hub``) follow one another. Rows are dealt to parts by their hub or
    ``key``, large hubs to parts of their own; sums of the parts before give each its first number."""
    parts = max(1, -(-total // NUMBERED_ROWS))
    large = F.col("members") > NUMBERED_ROWS
    rows = rows.withColumn("order", F.when(F.col("members") > 1, F.col("hub")).otherwise(F.col("key"))).withColumn(
        "part", F.when(large, F.col("hub")).otherwise(F.pmod("order", F.lit(parts)))).withColumn(
        "piece", F.when(large, F.pmod("key", F.ceil(F.col("members") / NUMBERED_ROWS))).otherwise(0))
    part = [group, "part", "piece"]
    sums = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(group).orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(*part).orderBy("order", "key"))
    return rows.withColumn("own", own).join(sums, part).withColumn(
        "position", F.col("before") + F.col("own") - 1).drop("order", "part", "piece", "own", "before")


def by_shard(values: list[int], shard: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), shard + 1)


def propagate(linked: DataFrame, free: list[int], rounds: int, work: Workspace) -> DataFrame:
    """Move linked rows (``hub``, ``members``, ``key``, ``shard``) to the shards of their neighbours and mark
    those that a quota let in as ``placed``. Takes their numbers from ``free``."""
    state, waiting = linked.withColumn("placed", F.lit(False)), linked.count()
    open_shards = set(range(len(free)))
    for r in range(rounds):
        room = F.array(*map(F.lit, sorted(open_shards))).cast("array<int>")
        votes = state.groupBy("hub", "shard").agg(F.count(F.lit(1)).alias("n"))
        vote = F.when(F.array_contains(room, F.col("shard")), F.struct("n", F.xxhash64("hub", "shard").alias("tie"), "shard"))
        any_open = F.element_at(room, (F.pmod(F.xxhash64("hub", F.lit(r)), F.size(room)) + 1).cast("int"))
        wish = votes.groupBy("hub").agg(F.max(vote).alias("most")).select(
            "hub", F.coalesce("most.shard", any_open).alias("target"))
        # Small groups are let in whole, large ones member by member as far as the quota goes.
        large = F.col("members") > sum(free) // (len(free) * 16)
        step = F.pmod(F.when(large, F.xxhash64("key")).otherwise(F.xxhash64("hub")), F.lit(QUOTA_STEPS))
        moving = work.stored(state.join(wish, "hub").withColumn("step", F.when(~F.col("placed"), step)), f"round-{r}")
        asked = moving.where("step IS NOT NULL").groupBy("target", "step").agg(F.count(F.lit(1)).alias("n"))
        up_to = F.sum("n").over(Window.partitionBy("target").orderBy("step"))
        fits = up_to <= by_shard(free, F.col("target"))
        answers = asked.select("target", "step", "n", F.when(fits, up_to).alias("sum")).groupBy("target").agg(
            F.sum("n").alias("asked"), F.coalesce(F.max("sum"), F.lit(0)).alias("let_in"),
            F.max(F.when(F.col("sum").isNotNull(), F.col("step"))).alias("step")).collect()
        last = [-1] * len(free)
        for t in answers:
            last[t.target] = -1 if t.step is None else t.step
            free[t.target] -= t.let_in
            waiting -= t.let_in
            if t.let_in < t.asked:
                open_shards.discard(t.target)
        enters = F.coalesce(F.col("step") <= by_shard(last, F.col("target")), F.lit(False))
        state = moving.withColumn("shard", F.when(enters, F.col("target")).otherwise(F.col("shard"))).withColumn(
            "placed", F.col("placed") | enters).drop("target", "step")
        if not waiting or not open_shards:
            break
    return state


def balanced_shards(rows: DataFrame, hub: Column, key: Column, shards: int = 8, rounds: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to rows.

    Row counts of the shards differ by one at most. Rows of equal ``hub`` (null: not linked)
    share a shard as far as that allows; a group larger than a shard fills one after another.
    ``key`` names what tells rows apart; rows with equal keys are interchangeable. Columns of
    the input named ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    work = Workspace(rows.sparkSession, "sharding")
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = work.stored(rows.select(F.struct(*columns).alias("row"), F.xxhash64(hub).alias("hub"),
                                   hub.isNotNull().alias("has_hub"), F.xxhash64(key).alias("key")), "rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    free = list(quota)
    groups = rows.where("has_hub").groupBy("hub").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = rows.join(groups, "hub", "left").withColumn(
        "members", F.when(F.col("has_hub"), F.col("members"))).fillna(1, "members")
    own = F.pmod("key", F.lit(shards)).cast("int")
    placed = propagate(rows.where("members > 1").select("row", "hub", "members", "key", own.alias("shard")), free, rounds, work)
    kept = ["row", "hub", "members", "key"]
    dealt = placed.select(*kept, F.when(F.col("placed"), F.col("shard")).otherwise(-1).alias("shard")).unionByName(
        rows.where("members = 1").select(*kept, F.lit(-1).alias("shard")))
    dealt = numbered(work.stored(dealt, "dealt"), "shard", total)
    filled = [q - f for q, f in zip(quota, free)]
    ends = [sum(free[:s + 1]) for s in range(shards)]
    rest = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("position")))
    shard = F.when(F.col("shard") < 0, rest).otherwise(F.col("shard"))
    first = [n - (e - f) for n, e, f in zip(filled, ends, free)]
    slot = F.when(F.col("shard") < 0, F.col("position") + by_shard(first, rest)).otherwise(F.col("position"))
    return dealt.select("row.*", shard.alias("shard"), slot.cast("long").alias("slot"))


def shard_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """Spread documents over shards of equal counts (law ``rows``), equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none),
    ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` (null: this law deals all rows
    anew when shards are added), one row per input row. Null texts are linked with nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.when(F.col(text_col).isNotNull(), F.xxhash64(text)).alias("same"))
    dealt = balanced_shards(rows, F.col("same"), F.struct("doc_id", "text_crc32"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of equal counts, equal texts together."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
