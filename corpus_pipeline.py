"""From raw documents to shards of training text, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on everything the stage before kept, and
returns documents for the next; the last returns where each document goes.

Every stage takes null, empty and very long texts, repeated rows and rows without an id, and
returns no documents for an empty table. Rows are judged by id and text together, so repeated rows
share one fate, except that ``mixing`` may repeat them and ``near_duplicates`` goes by id alone: it
keeps all rows of a group's smallest id. Documents without text are similar to nothing.

* ``language`` drops documents that no language model recognises.
* ``near_duplicates`` keeps one document of each group of similar ones: the smallest id.
* ``decontamination`` drops documents that hold passages of benchmark items.
* ``mixing`` repeats or drops documents so that sources reach their target weights.
* ``sharding`` deals the mix out to shards of equal counts, copies together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.contamination import find_contamination
from rivulet.llm.language import four_fifths, identify_languages
from rivulet.llm.mixing import mix_sources
from rivulet.llm.sharding import shard_documents
from rivulet.llm.similar_sets import similar_groups
from rivulet.llm.workspace import Workspace


def chosen(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The documents whose id and text are among ``keys`` (``doc_id``, ``version``), or are not."""
    keys = keys.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), how)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return chosen(docs, identify_languages(docs, four_fifths()).where("rejected"), "left_anti")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = similar_groups(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(groups, F.col("doc_id") == F.col("_id"), "left_anti")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return chosen(docs, find_contamination(docs, benchmark).where("contaminated"), "left_anti")


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.max("copies").alias("_copies")).where("_copies > 0")
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next starts."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        docs = work.stored(stage(spark, docs, sf_dir), name)
        if before:
            work.drop(before)
        before = name
    return docs
