"""The water register beyond pipes and valves: leaks, hydrants, installations and subscribers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.functions import numbers as N
from rivulet.functions import text as T
from rivulet.operators import water as W
from rivulet.plans.sewer_export import encode_class
from rivulet.plans.water import SUBSCRIBER_DEFAULT, SUBSCRIBER_ROUTES, YEAR_RANGE
from rivulet.session import materialize, output_dir
from rivulet.sources import xtf
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table
from rivulet.specs import exchange as X

#: Exchange class of each kind of installation.
INSTALLATIONS = {"tank": "wasserbehaelter", "pump": "foerderanlage", "source": "wassergewinnungsanlage",
                 "pressurecontrol": "anlage", "treatment": "wassergewinnungsanlage", "chamber": "anlage"}
#: What the outline of an installation is exported as, by its kind.
OUTLINES = {"tank": "Wasserbehaelter", "pump": "Foerderanlage", "treatment": "Wassergewinnungsanlage.uebrige", "chamber": "Anlage"}
LITRES = 1000


def by_kind(names: dict[str, str]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(v) for pair in names.items() for v in pair]), "installation_kind")


def water_assets(objects: DataFrame, pipes: DataFrame) -> DataFrame:
    """Rows of the exchange from ``objects``: ``exchange_class``, ``art`` and ``volume_m3`` with the source's
    own columns. Leaks need a known pipe, installations a known kind. An installation with an outline
    gives a second row for it."""
    def of(table: str) -> DataFrame:
        return objects.where(F.col("table_name") == table)

    leaks = of("water_leak").join(pipes.select(F.col("id").alias("fk_pipe")), "fk_pipe", "left_semi").select(
        *objects.columns, F.lit("schadenstelle").alias("exchange_class"), F.col("cause").alias("art"))
    hydrants = of("water_hydrant").select("*", F.lit("hydrant").alias("exchange_class"), F.when(
        F.col("underground"), F.col("model_inf")).otherwise(F.col("model_sup")).alias("art"))
    chamber = F.when(F.col("networkseparation"), F.lit("Schacht.Zonentrennung")).otherwise(F.lit("Schacht.unbekannt"))
    kind = F.col("installation_kind")
    installations = of("water_installation").select("*", by_kind(INSTALLATIONS).alias("exchange_class"), F.when(
        kind == "treatment", F.lit("Aufbereitungsanlage.unbekannt")).when(kind == "chamber", chamber).alias("art")).where(
        "exchange_class IS NOT NULL")
    outlines = of("water_installation").where("geometry_polygon IS NOT NULL").select(
        "*", F.lit("spezialbauwerk").alias("exchange_class"), by_kind(OUTLINES).alias("art")).where("art IS NOT NULL")
    subscribers = W.route_rows(of("subscriber"), "subscriber_type", SUBSCRIBER_ROUTES, SUBSCRIBER_DEFAULT).withColumn(
        "art", F.when(F.col("exchange_class") == "anlage", F.lit("Brunnen")).otherwise(F.col("subscriber_type")))
    volume = F.when(F.col("exchange_class") == "wasserbehaelter", F.greatest(
        F.coalesce("storage_total", F.lit(0.0)) / LITRES, F.lit(0.0)))
    return reduce(DataFrame.unionByName, [leaks, hydrants, installations, outlines, subscribers]).withColumn("volume_m3", volume)


def export_water_assets(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write leaks, hydrants, installations and subscribers as one water transfer; returns
    ``(exchange_class, source_table, source_id, art, volume_m3)``.

    Beside ``assets.xtf``, ``leaks_without_pipe`` holds the leaks that were left out, and
    ``assets_validation`` the faults of the written file.
    """
    reg = Register(spark, register_dir)
    target = out_dir or output_dir(spark, "export_water_assets")
    objects, pipes = reg["water_object"], reg["water_pipe"]
    write_table(objects.where("table_name = 'water_leak'").join(
        pipes.select(F.col("id").alias("fk_pipe")), "fk_pipe", "left_anti"), f"{target}/leaks_without_pipe")
    assets = materialize(water_assets(objects, pipes))
    outline = F.col("exchange_class") == "spezialbauwerk"
    # An outline shares its source's number, so sources have even transfer ids and outlines odd ones.
    rows = assets.withColumn("obj_id", T.object_id(F.col("id") * 2 + outline.cast("long"))).withColumn(
        "year", N.clamp("year", *YEAR_RANGE, keep_null=True)).withColumn(
        "height", G.first_vertex(F.col("geometry")).getField("z")).withColumn(
        "outline", F.when(outline, G.force_2d(G.to_lv95(F.col("geometry_polygon"))))).withColumn(
        "geometry", F.when(~outline, G.force_2d(G.to_lv95(F.col("geometry")))))
    lines = reduce(DataFrame.unionByName, [encode_class(rows.where(F.col("exchange_class") == spec.exchange_class), spec,
                                                        reg["value_list"], None) for spec in X.WATER_ASSETS])
    lines = materialize(lines.withColumn("document", F.lit("all")))
    n_files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    xtf.write_transfer(lines, f"{target}/assets.xtf", [X.MODEL_WATER], n_files)
    write_table(xtf.check_documents(spark, f"{target}/assets.xtf"), f"{target}/assets_validation")
    return assets.select("exchange_class", F.col("table_name").alias("source_table"), F.col("id").alias("source_id"), "art", "volume_m3")


EXPORT_WATER_ASSETS_SQL = """
WITH a AS (
  SELECT 'schadenstelle' AS exchange_class, *, cause AS art FROM water_object
  WHERE table_name = 'water_leak' AND fk_pipe IN (SELECT id FROM water_pipe)
  UNION ALL SELECT 'hydrant', *, CASE WHEN underground THEN model_inf ELSE model_sup END FROM water_object WHERE table_name = 'water_hydrant'
  UNION ALL SELECT CASE installation_kind WHEN 'tank' THEN 'wasserbehaelter' WHEN 'pump' THEN 'foerderanlage'
    WHEN 'source' THEN 'wassergewinnungsanlage' WHEN 'treatment' THEN 'wassergewinnungsanlage' ELSE 'anlage' END, *,
    CASE installation_kind WHEN 'treatment' THEN 'Aufbereitungsanlage.unbekannt' WHEN 'chamber' THEN
      CASE WHEN networkseparation THEN 'Schacht.Zonentrennung' ELSE 'Schacht.unbekannt' END END FROM water_object
  WHERE table_name = 'water_installation' AND installation_kind IN ('tank', 'pump', 'source', 'treatment', 'chamber', 'pressurecontrol')
  UNION ALL SELECT 'spezialbauwerk', *, CASE installation_kind WHEN 'tank' THEN 'Wasserbehaelter' WHEN 'pump' THEN 'Foerderanlage'
    WHEN 'treatment' THEN 'Wassergewinnungsanlage.uebrige' ELSE 'Anlage' END FROM water_object
  WHERE table_name = 'water_installation' AND geometry_polygon IS NOT NULL
  AND installation_kind IN ('tank', 'pump', 'treatment', 'chamber')
  UNION ALL SELECT CASE WHEN subscriber_type = 'Fountain' THEN 'anlage' ELSE 'hausanschluss' END, *,
    CASE WHEN subscriber_type = 'Fountain' THEN 'Brunnen' ELSE subscriber_type END FROM water_object WHERE table_name = 'subscriber')
SELECT exchange_class, table_name AS source_table, id AS source_id, art,
  CASE WHEN exchange_class = 'wasserbehaelter' THEN greatest(coalesce(storage_total, 0) / 1000, 0) END AS volume_m3 FROM a
"""
