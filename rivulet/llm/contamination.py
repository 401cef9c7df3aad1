"""Benchmark passages in training documents, found by a prefix-filtered set join.

A window of consecutive item words can occur in a document only if its rarest word does. So
words are counted over the documents, each window is indexed by its rarest word alone (for
containment of a whole window, one word is all the prefix that is needed), and the document
words that meet the index propose where a window may start. Starts that leave no room for the
window are dropped, the rest are verified word by word.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import passages as ps
from rivulet.llm.workspace import Workspace

#: Runs of ASCII digits and letters and of characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Index rows that are sent to every task; a larger index meets the words by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it is within the bound."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``item`` and the ``window`` (array of words) of every run of ``length`` item words; an item
    of fewer words, but not none, is one window."""
    item = benchmark.select(F.col(id_col).cast("string").alias("item"),
                            words(F.translate(text_col, UPPER, LOWER)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    return item.select("item", "w", F.explode(starts).alias("at")).select(
        "item", F.slice("w", F.col("at"), length).alias("window")).distinct()


def rarest_words(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word in the documents and that word's place."""
    parts = windows.select("window").distinct().select("window", F.posexplode("window").alias("place", "w")).withColumn(
        "word", F.lower("w"))
    seen = texts.select(F.explode(words(F.col("text"))).alias("w")).select(F.lower("w").alias("word"))
    counts = seen.join(small(parts.select("word").distinct()), "word", "left_semi").groupBy("word").count()
    return parts.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "place")).alias("rarest")).where(
        "rarest.n > 0").select("window", "rarest.word", "rarest.place")


def covered_words(hits: Column) -> Column:
    """Number of words in the union of sorted ``(start, n)`` runs."""
    zero = F.struct(F.lit(0).alias("until"), F.lit(0).alias("total"))

    def add(state: Column, hit: Column) -> Column:
        until = F.greatest(state["until"], hit["start"] + hit["n"])
        return F.struct(until.alias("until"),
                        (state["total"] + until - F.greatest(state["until"], hit["start"])).alias("total"))

    return F.aggregate(hits, zero, add, lambda s: s["total"].cast("long"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", length: int = 10) -> DataFrame:
    """Find every occurrence of ``length`` consecutive benchmark words in the documents.

    Returns ``doc_id``, ``version`` (hash of the text), ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (ids of the items found, as sorted strings) and ``contaminated``, one
    row per input row. Words are runs of ASCII digits and letters and of characters beyond ASCII;
    A-Z count as a-z. Null texts have no words. Repeated rows get equal results; items without
    an id are found, but not named. Other columns are ignored. With an empty benchmark nothing
    is contaminated.
    """
    work = Workspace(documents.sparkSession, "contamination")
    texts = ps.keyed(documents, id_col, text_col)
    windows = work.stored(item_windows(benchmark, item_col, item_text_col, length), "windows")
    index = work.stored(rarest_words(windows, texts), "index")
    places = texts.select("doc", "version", F.posexplode(words(F.col("text"))).alias("at", "w")).withColumn(
        "word", F.lower("w"))
    starts = places.join(small(index), "word").where("at >= place").select(
        "doc", "version", (F.col("at") - F.col("place")).alias("start"), "window")
    proposed = starts.groupBy("doc", "version").agg(F.collect_set(F.struct("start", "window")).alias("proposed"))
    text = F.when(F.col("proposed").isNull(), F.col("text")).otherwise(F.translate("text", UPPER, LOWER))
    found = texts.join(proposed.hint("shuffle_hash"), ["doc", "version"], "left").select(
        "doc", "version", words(text).alias("w"), "proposed").select(
        "doc", "version", F.size("w").cast("long").alias("n_words"), F.filter(
            "proposed", lambda p: F.slice("w", p["start"] + 1, F.size(p["window"])) == p["window"]).alias("hits"))
    found = work.stored(found, "found")
    named = found.where(F.size("hits") > 0).select("doc", "version", F.explode("hits.window").alias("window")).distinct()
    items = named.join(small(windows), "window").groupBy("doc", "version").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    runs = F.array_sort(F.transform("hits", lambda h: F.struct(
        h["start"].alias("start"), F.size(h["window"]).alias("n"))))
    n_hit = F.when(F.size("hits") > 0, covered_words(runs)).otherwise(F.lit(0).cast("long"))
    return found.join(items, ["doc", "version"], "left").select(
        ps.original_id(F.col("doc")).alias("doc_id"), "version", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text and which items it holds."""
    found = find_contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
