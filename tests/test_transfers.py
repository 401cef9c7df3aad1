"""Transfers: export then read back, model detection, import idempotence and the
self-referencing organisation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet.plans import sewer_export
from rivulet.sources import xtf
from rivulet.sources.versioned import VersionConflict, new_version_name, publish_version, read_current

from helpers import data_dir

TABLES = ["organisation", "ww_structure", "channel", "manhole", "ww_node", "reach", "reach_point", "examination",
          "damage", "maintenance_event_links"]


def test_catalogue_of_an_export_reads_no_text_of_its_lines(spark):
    catalogue = sewer_export.export_kek(spark, data_dir("sf0.001"), out_dir=f"{tempfile.mkdtemp(prefix='lines-')}/export")
    plan = catalogue._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<bid:string,class_tag:string,tid:string>" in plan


# A made-up transfer: one organisation named as its own data owner and provider.
SELF_REFERENCING = """<?xml version="1.0" encoding="UTF-8"?>
<TRANSFER xmlns="http://www.interlis.ch/INTERLIS2.3">
<HEADERSECTION VERSION="2.3" SENDER="test"><MODELS>
<MODEL NAME="SIA405_Base_Abwasser_LV95" VERSION="1" URI="x"/><MODEL NAME="SIA405_ABWASSER_2015_LV95" VERSION="1" URI="x"/>
</MODELS></HEADERSECTION>
<DATASECTION>
<SIA405_Base_Abwasser_LV95.Administration BID="b1">
<!-- a comment with <markup> inside -->
<SIA405_Base_Abwasser_LV95.Administration.Organisation TID="chtest0000000001">
<OBJ_ID>chtest0000000001</OBJ_ID>
<Metaattribute><SIA405_Base_LV95.Metaattribute>
<Datenherr>Abwasserverband Testtal</Datenherr><Datenlieferant>Abwasserverband Testtal</Datenlieferant>
<Letzte_Aenderung>20210120</Letzte_Aenderung>
</SIA405_Base_LV95.Metaattribute></Metaattribute>
<Bezeichnung>Abwasserverband Testtal</Bezeichnung><Bemerkung></Bemerkung>
</SIA405_Base_Abwasser_LV95.Administration.Organisation>
</SIA405_Base_Abwasser_LV95.Administration>
</DATASECTION>
</TRANSFER>
"""


def test_newest_version_is_read_and_a_conflicting_one_refused(spark):
    table = tempfile.mkdtemp(prefix="versions-") + "/numbers"
    for i in range(4):
        publish_version(spark.range(i + 1), table)
        assert read_current(spark, table).count() == i + 1
    assert new_version_name("v99990101000000-abcdef01") > "v99990101000000-abcdef01"

    class Late:
        """Rows whose write ends only after another run has published."""

        def __init__(self, df):
            self.df, self.sparkSession, self.write = df, df.sparkSession, self

        def mode(self, _):
            return self

        def parquet(self, path):
            publish_version(self.df.limit(2), table)
            self.df.write.parquet(path)

    with pytest.raises(VersionConflict):
        publish_version(Late(spark.range(9)), table)
    assert read_current(spark, table).count() == 2


def test_water_transfer_with_hydraulics(spark):
    from rivulet.plans import water

    out = tempfile.mkdtemp(prefix="water-")
    catalogue = water.export_water_hydraulic(spark, data_dir("odd"), out_dir=out)
    objects = xtf.read_objects(spark, f"{out}/water.xtf")
    per_class = {r.class_tag.rsplit(".", 1)[-1]: r["count"] for r in objects.groupBy("class_tag").count().collect()}
    pieces = water.split_pipes_at_valves(spark, data_dir("odd")).count()
    assert per_class["Leitung"] == pieces == per_class["Hydraulischer_Strang"]
    assert per_class["Hydraulischer_Knoten"] == catalogue.where("exchange_class = 'hydraulischer_knoten'").count()
    assert spark.read.parquet(f"{out}/water_validation").count() == 0


def test_transfer_check_reads_alike_with_and_without_class_specs(spark):
    from rivulet.specs import exchange as X

    out = tempfile.mkdtemp(prefix="check-")
    sewer_export.export_kek(spark, data_dir("odd"), out_dir=out)
    generic = sewer_export.validate_transfer(spark, f"{out}/kek.xtf")
    by_class = sewer_export.validate_transfer(spark, f"{out}/kek.xtf", X.KEK_CLASSES)
    rows = sorted(tuple(r) for r in generic.collect())
    assert rows == sorted(tuple(r) for r in by_class.collect())
    assert all(r[4] == "unique_tid" for r in rows)


def made_up_objects(spark, n):
    """Lines of made-up objects in two baskets; ids hold characters that XML escapes."""
    tid = F.concat(F.lit('a&"b'), F.format_string("%05d", F.col("id")))
    topic = F.when(F.col("id") % 2 == 0, "M.Even").otherwise("M.Odd")
    tag = F.concat(topic, F.lit(".Thing"))
    return spark.range(n).select(topic.alias("topic"), F.concat(F.lit("b&"), topic).alias("bid"), tag.alias("class_tag"), tid.alias("tid"),
                                 F.concat(F.lit("<"), tag, F.lit(' TID="'), xtf.xml_text(tid), F.lit('"><NextRef REF="'), xtf.xml_text(tid),
                                          F.lit('"/><Name>x &lt; y</Name></'), tag, F.lit(">")).alias("line"))


def test_parts_of_a_document_are_read_by_many_tasks(spark):
    path = xtf.write_transfer(made_up_objects(spark, 2000), tempfile.mkdtemp(prefix="parts-") + "/m.xtf", [("M", "1", "x")], 8)
    read = xtf.read_objects(spark, path)
    assert read.select(F.spark_partition_id()).distinct().count() > 1
    got = sorted((r.bid, r.topic, r.class_tag, r.tid) for r in read.collect())
    assert got == sorted((r.bid, r.topic, r.class_tag, r.tid) for r in made_up_objects(spark, 2000).collect())
    # Made up for the test: a broken object in a last part, and no end of the document.
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    with open(f"{path}/{parts[-1]}", "w", encoding="utf-8") as fh:
        fh.write('<M.Odd.Thing TID="z">a & b</M.Odd.Thing>\n')
    broken = xtf.read_objects(spark, path).where(F.col("class_tag") == xtf.MALFORMED).collect()
    assert [(r.topic, os.path.basename(r.file)) for r in broken] == [("M.Odd", "m.xtf")]


def scans(df, kind):
    return df._jdf.queryExecution().optimizedPlan().toString().count(f" {kind}\n")


def test_written_documents_are_checked_in_one_read(spark):
    from rivulet.specs import exchange as X

    path = xtf.write_transfer(made_up_objects(spark, 20), tempfile.mkdtemp(prefix="once-") + "/m.xtf", [("M", "1", "x")], 2)
    refs = sewer_export._object_refs(spark, path, X.KEK_CLASSES)
    assert (scans(refs, "text"), scans(refs, "xml")) == (1, 0)


def test_long_documents_have_more_parts(spark, monkeypatch):
    monkeypatch.setattr(xtf, "PART_BYTES", 10_000)
    path = xtf.write_transfer(made_up_objects(spark, 2000), tempfile.mkdtemp(prefix="long-") + "/m.xtf", [("M", "1", "x")], 2)
    sizes = [os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.startswith("part-")]
    assert len(sizes) > 10 and max(sizes) < 30_000
