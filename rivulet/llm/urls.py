"""URL filter: rules first, then the likelihood ratio of two character models.

URLs that a rule decides train the models: one of accepted and one of rejected addresses. Each
is a Markov model of variable order: a character's probability after its last three characters
is smoothed with that after two, one and none. URLs without a rule are judged by the difference
of their log-likelihoods per character, against a limit calibrated on held-out decided URLs.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.workspace import Workspace

#: Characters of the models; a capital counts as its letter, anything else as ``*``.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789.-_/"
ORDER = 3
#: Weight of the shorter context's estimate, in observed characters.
SMOOTHING = 4.0

#: Verdict, host and path of the rules that decide ``judged_pages``.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path, without query and fragment; both
    are empty for a null URL and one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``: its host is the URL's or
    a parent domain, and the path starts with the rule's."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(found)
    return found


def grams(addresses: DataFrame) -> DataFrame:
    """One row for each character of each ``address``, with the three before it (``^`` before the
    first), as ``gram``; other columns are carried along."""
    plain = F.regexp_replace(F.lower("address"), f"[^{ALPHABET}]".replace("-", r"\-"), "*")
    padded = F.concat(F.lit("^" * ORDER), plain)
    starts = F.sequence(F.lit(1), F.length("padded") - ORDER)
    return (addresses.where(F.length("address") > 0).withColumn("padded", padded)
            .withColumn("at", F.explode(starts))
            .withColumn("gram", F.expr(f"substring(padded, at, {ORDER + 1})")).drop("padded", "at"))


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gram`` and the log-likelihood difference ``score`` of its last character, from the counts
    ``accepted`` and ``rejected`` of every gram. Grams that only unjudged URLs hold have zero counts."""
    sides = ("accepted", "rejected")
    totals = counts.agg(*(F.coalesce(F.sum(s), F.lit(0)).alias(f"all_{s}") for s in sides))
    total = totals.first()
    estimate = {s: F.lit(1.0 / (len(ALPHABET) + 2)) for s in sides}
    scored = counts
    for order in range(ORDER + 1):
        if order == 0:
            scored = scored.withColumns({f"context_{s}": F.lit(total[f"all_{s}"]) for s in sides})
        else:
            context = F.substring("gram", ORDER + 1 - order, order)
            sums = counts.groupBy(context.alias("context")).agg(*(F.sum(s).alias(f"context_{s}") for s in sides))
            scored = scored.withColumn("context", context).join(sums, "context").drop("context")
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        sums = counts.groupBy(tail.alias("tail")).agg(*(F.sum(s).alias(f"tail_{s}") for s in sides))
        scored = scored.withColumn("tail", tail).join(sums, "tail").drop("tail")
        scored = scored.withColumns({f"p_{s}": (F.col(f"tail_{s}") + SMOOTHING * estimate[s])
                                     / (F.col(f"context_{s}") + SMOOTHING) for s in sides})
        scored = scored.drop(*(f"{k}_{s}" for k in ("context", "tail") for s in sides))
        estimate = {s: F.col(f"p_{s}") for s in sides}
    return scored.select("gram", (F.log("p_accepted") - F.log("p_rejected")).alias("score"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every URL: by its longest rule, else by the models.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and ``score``
    (log-likelihood difference per character, null for a decided or empty address), one row per
    input row. Null URLs and those without ``://`` have no address and are blocked. If the rules
    decide no URL for one of the verdicts, there is nothing to compare and the rest is allowed.
    Other columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(pages.sparkSession, "urls")
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = split.withColumn("by", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "address", F.concat("host", "path"))
    addresses = judged.groupBy("address").agg(F.first("by.verdict").alias("verdict"), F.count(F.lit(1)).alias("n"))
    # Equal addresses are scored once; a fifth of the decided ones is kept for the limit.
    held_out = F.crc32(F.col("address").cast("binary")) % 5 == 0
    addresses = work.stored(addresses.withColumn("held_out", held_out), "addresses")
    learns = F.when(~F.col("held_out"), F.col("n")).otherwise(0)
    counts = work.stored(grams(addresses).groupBy("gram").agg(
        *(F.sum(F.when(F.col("verdict") == v, learns).otherwise(0)).alias(s)
          for v, s in (("allow", "accepted"), ("block", "rejected")))), "counts")
    # At most (len(ALPHABET) + 2) ** 4 rows (3.1 million), whatever the number of URLs.
    scores = F.broadcast(work.stored(gram_scores(counts), "scores"))
    unjudged = F.col("verdict").isNull() | F.col("held_out")
    rated = work.stored(grams(addresses.where(unjudged)).join(scores, "gram").groupBy("address").agg(
        F.first("verdict").alias("verdict"), F.avg("score").alias("score")), "rated")
    known = {r.verdict: r for r in rated.where("verdict IS NOT NULL").groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev("score"), F.lit(0.0)).alias("sd")).collect()}
    limit = float("-inf")
    if len(known) == 2:
        # Equally many standard deviations from the accepted mean as from the rejected one.
        a, r = known["allow"], known["block"]
        spread = a.sd + r.sd
        limit = (a["mean"] * r.sd + r["mean"] * a.sd) / spread if spread else (a["mean"] + r["mean"]) / 2
    rated = rated.where("verdict IS NULL").select("address", "score")
    by_model = F.when((F.col("address") != "") & (F.coalesce("score", F.lit(0.0)) >= limit), "allow").otherwise("block")
    return judged.join(rated, "address", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce(F.col("by.verdict"), by_model).alias("verdict"), "score")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
