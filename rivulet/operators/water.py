"""Drinking-water network edits: splitting pipes at valves and rewiring the hydraulic graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ranking import row_positions


def valves_on_pipes(valve: DataFrame, pipe: DataFrame) -> DataFrame:
    """``(pipe_id, valve_id, i, k)``: valves whose pipe exists, numbered 1..k by valve id per pipe."""
    on_pipe = valve.select(F.col("fk_pipe").alias("pipe_id"), F.col("id").alias("valve_id")).join(
        pipe.select(F.col("id").alias("pipe_id")), "pipe_id", "left_semi")
    numbered = row_positions(on_pipe, [F.col("valve_id").asc()], group=["pipe_id"], name="i")
    counts = on_pipe.groupBy("pipe_id").agg(F.count(F.lit(1)).alias("k"))
    return numbered.join(counts, "pipe_id")


def split_pipes_at_valves(pipe: DataFrame, valve: DataFrame) -> DataFrame:
    """Pipe pieces ``(pipe_id, valve_id, from_fraction, to_fraction, length_2d)``.

    The i-th valve of a pipe (by valve id) takes the fraction [2^-i, 2^-(i-1)] as a new
    piece; the pipe keeps [0, 2^-k]. Lengths scale with the fraction, so a pipe's pieces
    sum to its length. Valves without an existing pipe cut nothing.
    """
    cuts = valves_on_pipes(valve, pipe)
    k = cuts.groupBy("pipe_id").agg(F.max("k").alias("k"))
    pipes = pipe.select(F.col("id").alias("pipe_id"), F.col("_length2d").cast("double").alias("_len"))
    kept = pipes.join(k, "pipe_id", "left").select(
        "pipe_id", F.lit(None).cast("bigint").alias("valve_id"), F.lit(0.0).alias("from_fraction"),
        F.pow(F.lit(2.0), -F.coalesce(F.col("k"), F.lit(0)).cast("double")).alias("to_fraction"), "_len")
    pieces = cuts.join(pipes, "pipe_id").select(
        "pipe_id", "valve_id", F.pow(F.lit(2.0), -F.col("i").cast("double")).alias("from_fraction"),
        F.pow(F.lit(2.0), -(F.col("i") - F.lit(1)).cast("double")).alias("to_fraction"), "_len")
    both = kept.unionByName(pieces)
    length = F.col("_len") * (F.col("to_fraction") - F.col("from_fraction"))
    return both.select("pipe_id", "valve_id", "from_fraction", "to_fraction", length.alias("length_2d"))


def rewire_split_edges(pipe: DataFrame, valve: DataFrame) -> DataFrame:
    """Hydraulic edges ``(edge_id, pipe_id, valve_id, from_node, to_node, from_fraction, to_fraction)``.

    Each valve becomes a node ``valve:<id>`` at the start of its piece. Along the pipe
    from ``fk_node_a`` to ``fk_node_b`` the pieces are: the kept piece up to the k-th
    valve's node, then each valve's piece up to the node of the valve numbered one
    lower, the first valve's piece ending at ``fk_node_b``. Pipe nodes are ``node:<id>``.
    """
    cuts = valves_on_pipes(valve, pipe)
    ends = pipe.select(F.col("id").alias("pipe_id"),
                       F.concat(F.lit("node:"), F.col("fk_node_a").cast("string")).alias("node_a"),
                       F.concat(F.lit("node:"), F.col("fk_node_b").cast("string")).alias("node_b"))
    nodes = cuts.select("pipe_id", F.col("i").alias("_j"),
                        F.concat(F.lit("valve:"), F.col("valve_id").cast("string")).alias("_node"))
    last = nodes.join(cuts.select("pipe_id", F.col("k").alias("_j")).distinct(), ["pipe_id", "_j"]).select(
        "pipe_id", F.col("_node").alias("_last_valve_node"))
    kept = ends.join(last, "pipe_id", "left").select(
        F.concat(F.lit("pipe:"), F.col("pipe_id").cast("string")).alias("edge_id"), "pipe_id",
        F.lit(None).cast("bigint").alias("valve_id"), F.col("node_a").alias("from_node"),
        F.coalesce(F.col("_last_valve_node"), F.col("node_b")).alias("to_node"))
    prev = nodes.select("pipe_id", (F.col("_j") + F.lit(1)).alias("i"), F.col("_node").alias("_to_valve_node"))
    pieces = (cuts.join(prev, ["pipe_id", "i"], "left").join(ends, "pipe_id")
              .select(F.concat(F.lit("valve:"), F.col("valve_id").cast("string")).alias("edge_id"), "pipe_id",
                      "valve_id", F.concat(F.lit("valve:"), F.col("valve_id").cast("string")).alias("from_node"),
                      F.coalesce(F.col("_to_valve_node"), F.col("node_b")).alias("to_node")))
    return kept.unionByName(pieces)


def hydraulic_nodes(pipe: DataFrame, valve: DataFrame) -> DataFrame:
    """``(node_id, kind, source_id)``: pipe end nodes and one inserted node per cutting valve."""
    ends = pipe.select(F.explode(F.array("fk_node_a", "fk_node_b")).alias("source_id")).where(
        F.col("source_id").isNotNull()).distinct()
    pipe_nodes = ends.select(F.concat(F.lit("node:"), F.col("source_id").cast("string")).alias("node_id"),
                             F.lit("node").alias("kind"), "source_id")
    cuts = valves_on_pipes(valve, pipe)
    valve_nodes = cuts.select(F.concat(F.lit("valve:"), F.col("valve_id").cast("string")).alias("node_id"),
                              F.lit("valve").alias("kind"), F.col("valve_id").alias("source_id"))
    return pipe_nodes.unionByName(valve_nodes)


def route_rows(df: DataFrame, col: str, cases: dict, default: str, out: str = "exchange_class") -> DataFrame:
    """Tag each row with exactly one target class: the case of ``col``, else ``default`` (nulls too)."""
    expr = None
    for value, target in cases.items():
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    tag = F.lit(default) if expr is None else F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))
    return df.withColumn(out, tag)
