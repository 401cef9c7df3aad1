"""Extracts for many callers at once: each order names network elements and gets a KEK transfer of
its own, with the labels of its objects.

Every step joins (order, element) pairs, so one run serves all orders however many there are. An
object is encoded once, whatever the number of orders that want it; only its references are
resolved for each order, since one order may hold a reference's target and another may not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.merge import latest_rows
from rivulet.operators.references import resolve_references, with_references
from rivulet.plans import sewer_export as E
from rivulet.plans.labels import LABEL_CLASSES, attach_labels, placed_labels
from rivulet.session import materialize, output_dir
from rivulet.sources import xtf
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table
from rivulet.specs import exchange as X

STRUCTURES = ["kanal", "normschacht"]


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def ordered_elements(reg: Register) -> tuple[DataFrame, DataFrame]:
    """``(order_id, obj_id, kind)`` of the nodes and reaches in each order: those that it names and,
    one hop on, those at both ends of the reaches that it names. Second, the named keys that are
    neither."""
    known = union([reg["ww_node"].select("obj_id", F.lit("node").alias("kind")),
                   reg["reach"].select("obj_id", F.lit("reach").alias("kind"))])
    orders = reg["sewer_object"].where("table_name = 'export_order'").select(
        F.col("obj_id").alias("order_id"), F.explode("elements").alias("obj_id")).where("obj_id IS NOT NULL").distinct()
    named = materialize(orders.join(known, "obj_id", "left").select("order_id", "obj_id", "kind"))
    points = named.where("kind = 'reach'").join(reg["reach"].select(
        "obj_id", F.explode(F.array("fk_reach_point_from", "fk_reach_point_to")).alias("point")), "obj_id").select(
        "order_id", "point").distinct()
    ends = points.join(reg["reach_point"].select(F.col("obj_id").alias("point"), F.col(
        "fk_wastewater_networkelement").alias("obj_id")), "point").join(known, "obj_id").select("order_id", "obj_id", "kind")
    return named.where("kind IS NOT NULL").union(ends).distinct(), named.where("kind IS NULL").select("order_id", "obj_id")


def ordered_objects(reg: Register, elements: DataFrame) -> DataFrame:
    """``(order_id, exchange_class, obj_id)`` of everything that belongs to the orders' elements."""
    def of(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("order_id", F.lit(name).alias("exchange_class"), "obj_id").distinct()

    nodes = elements.where("kind = 'node'").join(reg["ww_node"].select("obj_id", "fk_wastewater_structure"), "obj_id")
    reaches = elements.where("kind = 'reach'").join(reg["reach"].select(
        "obj_id", "fk_wastewater_structure", "fk_reach_point_from", "fk_reach_point_to"), "obj_id")
    owners = union([rows.select("order_id", F.col("fk_wastewater_structure").alias("obj_id")) for rows in (nodes, reaches)])
    owners = owners.distinct().join(reg["ww_structure"].select("obj_id"), "obj_id", "left_semi")
    structures = materialize(union([of("kanal", owners.join(reg["channel"], "obj_id", "left_semi")),
                                    of("normschacht", owners.join(reg["manhole"], "obj_id", "left_semi"))]))
    points = reaches.select("order_id", F.explode(F.array("fk_reach_point_from", "fk_reach_point_to")).alias("obj_id"))
    inspections = materialize(of("untersuchung", structures.select(
        "order_id", F.col("obj_id").alias("fk_wastewater_structure")).distinct().join(
        reg["examination"].select("obj_id", "fk_wastewater_structure"), "fk_wastewater_structure")))
    damages = latest_rows(reg["damage"].select("obj_id", "fk_examination", "last_modification")).join(
        inspections.select("order_id", F.col("obj_id").alias("fk_examination")), "fk_examination")
    return union([of("abwasserknoten", nodes), of("haltung", reaches), structures, inspections, of("kanalschaden", damages),
                  of("haltungspunkt", points.join(reg["reach_point"].select("obj_id"), "obj_id", "left_semi"))])


def encoded_objects(reg: Register, objects: DataFrame, labels: DataFrame) -> DataFrame:
    """Every object and label of the orders once, with its line and its references."""
    wanted = objects.select("exchange_class", "obj_id").distinct()
    rows = {**E.network_dataset(reg), "untersuchung": reg["examination"], "kanalschaden": latest_rows(reg["damage"])}
    targets = {**E.REFERENCE_SCOPE, "kanalschaden": {"fk_examination": ["untersuchung"]}}
    parts = []
    for spec in X.KEK_CLASSES:
        name = spec.exchange_class
        data = rows[name]
        if name != "organisation":
            data = data.join(wanted.where(F.col("exchange_class") == name).select("obj_id"), "obj_id", "left_semi")
        parts.append(E.encode_class(data, spec, reg["value_list"], reg["organisation"], targets=targets.get(name, {})))
    for spec, target in ((X.HALTUNG_TEXT, ["haltung"]), (X.ABWASSERBAUWERK_TEXT, STRUCTURES)):
        texts = labels.where(F.col("exchange_class") == spec.exchange_class)
        parts.append(E.encode_class(texts, spec, reg["value_list"], reg["organisation"], "tid", {"labelled": target}))
    return materialize(union(parts))


def exchange_labels(reg: Register) -> DataFrame:
    """Labels of reaches and structures with their transfer id, position and labelled object."""
    labels = attach_labels(placed_labels(reg), reg["reach"], reg["ww_structure"])[0]
    vertex = F.struct("x", "y", F.lit(None).cast("double").alias("z"), F.lit(False).alias("arc"))
    position = F.struct(F.lit("point").alias("kind"), F.lit(2056).alias("srid"), F.array(F.array(F.array(vertex))).alias("parts"))
    return labels.withColumn("position", F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), position)).withColumn(
        "tid", F.format_string("chlabel%09d", "label_id")).withColumnRenamed("obj_id", "labelled")


def export_orders(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one KEK transfer for each order and return ``(order_id, exchange_class, obj_id, label_id)``:
    a row for each exported object, and one for each of its labels.

    ``out_dir`` receives the transfers as ``orders.xtf/document=<order_id>``, and the tables
    ``unknown_elements`` (ordered keys that are no node or reach), ``cleared_references`` (references
    to objects outside their order, which are left out) and ``validation`` (faults of the written
    files). Each transfer holds the organisations that its objects name.
    """
    reg = Register(spark, register_dir)
    target = out_dir or output_dir(spark, "export_orders")
    elements, unknown = ordered_elements(reg)
    write_table(unknown, f"{target}/unknown_elements")
    objects = materialize(ordered_objects(reg, materialize(elements)))
    labels = exchange_labels(reg)
    of_layer = F.when(F.col("exchange_class") == "haltung", LABEL_CLASSES["reach"]).when(
        F.col("exchange_class").isin(STRUCTURES), LABEL_CLASSES["wastewater_structure"])
    labelled = objects.select("order_id", of_layer.alias("exchange_class"), F.col("obj_id").alias("labelled")).distinct()
    ordered_labels = materialize(labelled.join(labels, ["exchange_class", "labelled"]).select(
        "order_id", "exchange_class", "labelled", "label_id", "tid"))

    encoded = encoded_objects(reg, objects, labels)
    members = union([objects, ordered_labels.select("order_id", "exchange_class", F.col("tid").alias("obj_id"))])
    members = materialize(members.withColumnRenamed("order_id", "document").join(encoded, ["exchange_class", "obj_id"]))
    organisations = encoded.where("exchange_class = 'organisation'")
    named = members.select("document", F.explode("refs.value").alias("obj_id")).distinct().join(organisations, "obj_id")
    members = members.unionByName(named)
    references = materialize(resolve_references(members, members.select("document", "exchange_class", "obj_id")))
    write_table(references.where("value <> '' AND target IS NULL").drop("element", "target"), f"{target}/cleared_references")
    n_files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    path = xtf.write_transfer(with_references(members, references), f"{target}/orders.xtf",
                              [X.MODEL_KEK, X.MODEL_SIA405, X.MODEL_BASE], n_files)
    write_table(xtf.check_documents(spark, path), f"{target}/validation")
    return objects.withColumn("label_id", F.lit(None).cast("bigint")).unionByName(
        ordered_labels.select("order_id", "exchange_class", F.col("labelled").alias("obj_id"), "label_id"))


EXPORT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT obj_id AS order_id, unnest(elements) AS obj_id FROM sewer_object WHERE table_name = 'export_order'),
known AS (SELECT obj_id, 'node' AS kind FROM ww_node UNION ALL SELECT obj_id, 'reach' FROM reach),
seed AS (SELECT order_id, obj_id, kind FROM o JOIN known USING (obj_id)),
point AS (SELECT s.order_id, unnest([r.fk_reach_point_from, r.fk_reach_point_to]) AS obj_id FROM seed s JOIN reach r USING (obj_id)),
el AS (SELECT * FROM seed UNION SELECT p.order_id, k.obj_id, k.kind FROM point p JOIN reach_point q USING (obj_id)
       JOIN known k ON k.obj_id = q.fk_wastewater_networkelement),
n AS (SELECT order_id, t.* FROM el JOIN ww_node t USING (obj_id)),
r AS (SELECT order_id, t.* FROM el JOIN reach t USING (obj_id)),
s AS (SELECT order_id, obj_id FROM ww_structure JOIN (SELECT order_id, fk_wastewater_structure AS obj_id FROM n UNION
      SELECT order_id, fk_wastewater_structure FROM r) USING (obj_id)),
st AS (SELECT order_id, 'kanal' AS exchange_class, obj_id FROM s WHERE obj_id IN (SELECT obj_id FROM channel) UNION ALL
       SELECT order_id, 'normschacht', obj_id FROM s WHERE obj_id IN (SELECT obj_id FROM manhole)),
ex AS (SELECT DISTINCT order_id, e.obj_id FROM examination e JOIN st ON st.obj_id = e.fk_wastewater_structure),
d AS (SELECT * FROM damage QUALIFY row_number() OVER (PARTITION BY obj_id ORDER BY last_modification DESC) = 1),
net AS (SELECT order_id, 'abwasserknoten' AS exchange_class, obj_id FROM n UNION SELECT order_id, 'haltung', obj_id FROM r
  UNION SELECT * FROM st UNION SELECT order_id, 'untersuchung', obj_id FROM ex
  UNION SELECT ex.order_id, 'kanalschaden', d.obj_id FROM d JOIN ex ON ex.obj_id = d.fk_examination
  UNION SELECT order_id, 'haltungspunkt', obj_id FROM reach_point JOIN (
    SELECT order_id, unnest([fk_reach_point_from, fk_reach_point_to]) AS obj_id FROM r) USING (obj_id))
SELECT order_id, exchange_class, obj_id, NULL::BIGINT AS label_id FROM net
UNION ALL SELECT DISTINCT order_id, CASE layer WHEN 'reach' THEN 'haltung_text' ELSE 'abwasserbauwerk_text' END, obj_id, label_id
FROM map_label JOIN net USING (obj_id) WHERE label_text <> '' AND ((layer = 'reach' AND exchange_class = 'haltung')
  OR (layer = 'wastewater_structure' AND exchange_class IN ('kanal', 'normschacht')))
"""
