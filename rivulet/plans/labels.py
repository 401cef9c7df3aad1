"""Map labels: read label files written by a map renderer, annotate them with the register's
object keys and plan scale, merge the label sets of several scales, and attach them to the
exported objects.

Label files are GeoJSON feature collections of points with ``Layer``, ``FeatureID``,
``LabelText``, ``LabelRotation`` and, once annotated, ``qgep_obj_id`` and ``scale``
properties. They are read in parallel, one collection per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import numbers as N
from rivulet.sources.register import Register

GEOJSON_SCHEMA = """
type STRING,
crs STRUCT<type: STRING, properties: STRUCT<name: STRING>>,
features ARRAY<STRUCT<
  type: STRING,
  properties: STRUCT<Layer: STRING, FeatureID: BIGINT, LabelText: STRING, LabelRotation: DOUBLE,
                     qgep_obj_id: STRING, scale: STRING>,
  geometry: STRUCT<type: STRING, coordinates: ARRAY<DOUBLE>>>>
"""
# Canonical layer names of labelled classes, and the exchange class each labels.
REACH_LAYER = "reach"
STRUCTURE_LAYER = "wastewater_structure"
LABEL_CLASSES = {REACH_LAYER: "haltung_text", STRUCTURE_LAYER: "abwasserbauwerk_text"}
# Plan scales (exchange enumeration values).
PLAN_SCALES = ["Leitungskataster", "Werkplan", "Uebersichtsplan.UeP10", "Uebersichtsplan.UeP5",
               "Uebersichtsplan.UeP2"]
MAX_LABEL_SETS = 5


def read_map_labels(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per label point: ``(file, layer, feature_id, text, rotation, obj_id, scale, x, y, srid)``.

    ``srid`` comes from the collection's CRS name (``EPSG:<n>``); a feature without point
    coordinates gives null x and y.
    """
    raw = (spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true").json(paths)
           .select(F.col("_metadata.file_path").alias("file"), "crs", F.explode("features").alias("f")))
    srid = F.regexp_extract(F.col("crs.properties.name"), r"(\d+)\s*$", 1).try_cast("int")
    coords = F.col("f.geometry.coordinates")
    return raw.select(
        "file", F.col("f.properties.Layer").alias("layer"), F.col("f.properties.FeatureID").alias("feature_id"),
        F.col("f.properties.LabelText").alias("text"), F.col("f.properties.LabelRotation").alias("rotation"),
        F.col("f.properties.qgep_obj_id").alias("obj_id"), F.col("f.properties.scale").alias("scale"),
        F.try_element_at(coords, F.lit(1)).alias("x"), F.try_element_at(coords, F.lit(2)).alias("y"),
        srid.alias("srid"))


def annotate_labels(labels: DataFrame, features: DataFrame, scale: str) -> DataFrame:
    """Add the canonical layer, ``obj_id`` and plan ``scale`` to rendered labels.

    ``features`` maps ``(source_layer, feature_id)`` to ``(layer, obj_id)`` for the layers
    of labelled classes. Labels of other layers pass unchanged.
    """
    look = features.select(F.col("source_layer").alias("_src"), F.col("feature_id").alias("_fid"),
                           F.col("layer").alias("_layer"), F.col("obj_id").alias("_obj"))
    joined = labels.join(look, (labels["layer"] == look["_src"]) & (labels["feature_id"] == look["_fid"]), "left")
    hit = F.col("_obj").isNotNull()
    out = []
    for c in labels.columns:
        if c == "layer":
            out.append(F.when(hit, F.col("_layer")).otherwise(labels["layer"]).alias("layer"))
        elif c == "obj_id":
            out.append(F.when(hit, F.col("_obj")).otherwise(labels["obj_id"]).alias("obj_id"))
        elif c == "scale":
            out.append(F.when(hit, F.lit(scale)).otherwise(labels["scale"]).alias("scale"))
        else:
            out.append(labels[c])
    return joined.select(*out)


def merge_label_sets(sets: Sequence[DataFrame]) -> DataFrame:
    """Concatenate the label tables of up to five plan scales (columns missing from a set are null)."""
    if not sets or len(sets) > MAX_LABEL_SETS:
        raise ValueError(f"between 1 and {MAX_LABEL_SETS} label sets are merged")
    out = sets[0]
    for s in sets[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def attach_labels(labels: DataFrame, reaches: DataFrame, structures: DataFrame,
                  rotation_offset: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Labels of exported objects in exchange form, and the rejected labels with a reason.

    Kept: text that is not empty (blank text is text), a labelled layer, and an owner among the exported ``reaches``
    or ``structures`` (``obj_id`` columns). The rotation is shifted by ``rotation_offset``
    and folded into 0..359.9; text is aligned left and bottom.
    """
    owners = (reaches.select(F.lit(REACH_LAYER).alias("layer"), "obj_id")
              .unionByName(structures.select(F.lit(STRUCTURE_LAYER).alias("layer"), "obj_id"))
              .distinct().withColumn("_owner", F.lit(True)))
    tagged = labels.join(owners, ["layer", "obj_id"], "left")
    reason = (F.when(F.coalesce(F.col("text"), F.lit("")) == F.lit(""), F.lit("empty text"))
              .when(~F.col("layer").isin(list(LABEL_CLASSES)) | F.col("layer").isNull(), F.lit("unknown layer"))
              .when(F.col("_owner").isNull(), F.lit("owner not exported")))
    tagged = tagged.withColumn("reason", reason)
    cls = F.lit(None).cast("string")
    for layer, name in LABEL_CLASSES.items():
        cls = F.when(F.col("layer") == F.lit(layer), F.lit(name)).otherwise(cls)
    kept = tagged.where(F.col("reason").isNull()).select(
        *(c for c in ("label_id",) if c in labels.columns), cls.alias("exchange_class"), "layer", "obj_id", "text", "scale",
        N.normalize_angle(F.col("rotation"), rotation_offset).alias("rotation"), "x", "y",
        F.lit("Left").alias("hali"), F.lit("Bottom").alias("vali"))
    rejected = tagged.where(F.col("reason").isNotNull()).select(*labels.columns, "reason")
    return kept, rejected


def placed_labels(reg: Register) -> DataFrame:
    """The register's map labels with the column names of :func:`read_map_labels`."""
    return reg["map_label"].select("label_id", "layer", "obj_id", "scale", F.col("label_text").alias("text"),
                                   F.col("label_rotation").alias("rotation"), "x", "y")


def object_labels(spark: SparkSession, register_dir: str) -> DataFrame:
    """The map labels of all reaches and structures in exchange form."""
    reg = Register(spark, register_dir)
    return attach_labels(placed_labels(reg), reg["reach"], reg["ww_structure"])[0]


OBJECT_LABELS_SQL = """
SELECT label_id, CASE layer WHEN 'reach' THEN 'haltung_text' ELSE 'abwasserbauwerk_text' END AS exchange_class, obj_id
FROM map_label WHERE label_text <> '' AND ((layer = 'reach' AND obj_id IN (SELECT obj_id FROM reach))
  OR (layer = 'wastewater_structure' AND obj_id IN (SELECT obj_id FROM ww_structure)))
"""
