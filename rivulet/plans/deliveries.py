"""Checks of delivered transfer files before they are imported."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.sewer_import import PROFILES
from rivulet.session import materialize, output_dir
from rivulet.sources import xtf
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table

#: Elements whose text is a label, and the code list that it must be in.
LABEL_LISTS = {"Status": "ww_structure.status", "Material": "reach.material"}
#: The register's tables in which the reference of a delivered object may find its target.
TARGET_TABLES = ["examination", "damage", "sewer_object", "organisation", "ww_structure", "channel", "manhole", "ww_node", "reach",
                 "reach_point"]
FACT_SCHEMA = "file_name string, tid string, fact string, value string"
CHUNK = 1 << 20


class _Facts:
    """Parser target that notes, of each object in a basket, its class, its labels, whether it lacks
    provenance, and what it refers to. An object without a transfer id is a link: only its references
    are noted."""

    def __init__(self):
        self.open: list[str] = []
        self.noted: list[tuple[str, str, str]] = []
        self.tid: str | None = None
        self.provenance = False
        self.text: list[str] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self.open.append(xtf._local(tag))
        if len(self.open) < 4 or self.open[1] != "DATASECTION":
            return
        if len(self.open) == 4:
            self.tid, self.provenance = attributes.get("TID"), False
            if self.tid is not None:
                self.noted.append((self.tid, "class", self.open[-1].rsplit(".", 1)[-1]))
        elif len(self.open) == 5:
            self.provenance |= self.open[-1] == "Metaattribute"
            self.text = []
        if "REF" in attributes:
            self.noted.append((self.tid or "", "reference", attributes["REF"]))

    def data(self, text: str) -> None:
        if len(self.open) == 5 and self.open[-1] in LABEL_LISTS:
            self.text.append(text)

    def end(self, tag: str) -> None:
        if self.open[1:2] == ["DATASECTION"] and self.tid is not None:
            if len(self.open) == 5 and self.open[-1] in LABEL_LISTS and "".join(self.text):
                self.noted.append((self.tid, self.open[-1], "".join(self.text)))
            elif len(self.open) == 4 and not self.provenance:
                self.noted.append((self.tid, "provenance", ""))
        self.open.pop()

    def close(self) -> None:
        pass


def _file_facts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            target = _Facts()
            parser = ET.XMLParser(target=target)
            for start in range(0, len(content), CHUNK):
                parser.feed(content[start:start + CHUNK])
                yield pd.DataFrame([(name, *fact) for fact in target.noted], columns=["file_name", "tid", "fact", "value"], dtype=object)
                target.noted.clear()


def delivery_facts(files: DataFrame) -> DataFrame:
    """``(file_name, tid, fact, value)`` of the objects in well-formed ``files`` (``file_name``,
    ``content``): their class, labels, references and missing provenance, each once."""
    return files.select("file_name", "content").mapInPandas(_file_facts, FACT_SCHEMA).distinct()


def delivery_findings(files: DataFrame, value_list: DataFrame, keys: DataFrame, classes: list[str]) -> DataFrame:
    """``(file_name, tid, rule, detail)``: what is wrong with delivered files, each finding once.

    * malformed: the file has no content or is not well-formed; nothing else is said about it
    * model: its header names none of the known models
    * class: no import reads objects of this class (``classes`` are those read)
    * label: a status or material that its code list lacks
    * provenance: an object without owner, provider and date of change
    * reference: a key that neither an object of any well-formed file nor the register (``keys``) has
    """
    models = materialize(xtf.detect_text_model(files))
    faults = models.where("model IS NULL OR model = 'not found'").select(
        "file_name", F.lit("").alias("tid"), F.when(F.col("model").isNull(), "malformed").otherwise("model").alias("rule"),
        F.lit("").alias("detail"))
    facts = materialize(delivery_facts(files.join(models.where("model IS NOT NULL"), "file_name", "left_semi")))

    def found(rows: DataFrame, rule: str) -> DataFrame:
        return rows.select("file_name", "tid", F.lit(rule).alias("rule"), F.col("value").alias("detail"))

    labels = facts.where(F.col("fact").isin(list(LABEL_LISTS)))
    lists = F.create_map(*[F.lit(text) for pair in LABEL_LISTS.items() for text in pair])
    listed = value_list.select("list_name", F.col("value_de").alias("value"))
    named = facts.where("fact = 'reference'")
    held = keys.select(F.col("obj_id").alias("value")).union(facts.where("fact = 'class'").select("tid"))
    unknown = materialize(named.select("value").distinct().join(held, "value", "left_anti"))
    return reduce(DataFrame.union, [
        faults, found(facts.where((F.col("fact") == "class") & ~F.col("value").isin(classes)), "class"),
        found(labels.withColumn("list_name", lists[F.col("fact")]).join(listed, ["list_name", "value"], "left_anti"), "label"),
        found(facts.where("fact = 'provenance'"), "provenance"), found(named.join(unknown, "value", "left_semi"), "reference")]).distinct()


def validate_deliveries(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Findings of all delivered files (see :func:`delivery_findings`). Their number by file and rule is
    written to ``finding_counts`` under ``out_dir``."""
    reg = Register(spark, register_dir)
    keys = reduce(DataFrame.union, [reg[table].select("obj_id") for table in TARGET_TABLES])
    classes = sorted({spec.element for specs in PROFILES.values() for spec in specs})
    findings = materialize(delivery_findings(reg["transfer_file"], reg["value_list"], keys, classes))
    write_table(findings.groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("findings")),
                f"{out_dir or output_dir(spark, 'validate_deliveries')}/finding_counts")
    return findings
