"""Sewer exports: SIA405 (network) and KEK (network plus inspections and damages), in full or
for a selection, written as XTF transfers and reported as the catalogue of exported objects.

The export dataset is one DataFrame per exchange class; keys are unique per class by the
register's rules, and a repeated one is reported by the transfer check rather than dropped. References to objects outside the
transfer are nulled; damages without their (mandatory) inspection are quarantined. The
transfer is written, read back and checked (unique transfer ids, resolvable references),
and the check's issues are written beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.functions import text as T
from rivulet.operators import selection as S
from rivulet.operators.codes import bounded_broadcast, code_list
from rivulet.operators.merge import latest_rows, reject_orphans
from rivulet.plans import subset as plan_subset
from rivulet.session import materialize, output_dir
from rivulet.sources import xtf
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table
from rivulet.specs import exchange as X


def network_dataset(reg: Register, elements: DataFrame | None = None) -> dict[str, DataFrame]:
    """Application rows per SIA405 exchange class, restricted to ``elements`` when given.

    With a selection: nodes and reaches among the elements, the structures owning them,
    and the reach points at the ends of exported reaches. Organisations are always whole.
    """
    structure, channel, manhole = reg["ww_structure"], reg["channel"], reg["manhole"]
    node, reach, point = reg["ww_node"], reg["reach"], reg["reach_point"]
    if elements is not None:
        node = node.join(elements.select("obj_id"), "obj_id", "left_semi")
        reach = reach.join(elements.select("obj_id"), "obj_id", "left_semi")
        # Channels, manholes and inspections all follow from the structures: they are found once.
        owners = materialize(S.structures_of_elements(elements, reg["ww_node"], reg["reach"], structure))
        structure = structure.join(owners, "obj_id", "left_semi")
        point = point.join(S.reach_points_of_reaches(reach, point), "obj_id", "left_semi")
    return {
        "organisation": reg["organisation"],
        "kanal": structure.join(channel, "obj_id", "inner"),
        "normschacht": structure.join(manhole, "obj_id", "inner"),
        "abwasserknoten": node,
        "haltung": reach,
        "haltungspunkt": point,
    }


def inspection_dataset(reg: Register, network: dict[str, DataFrame], selected: bool,
                       quarantine_dir: str | None) -> dict[str, DataFrame]:
    """KEK classes: inspections (all, or those of exported structures) and their current damages.

    Current damages whose inspection is not exported are written to ``quarantine_dir``.
    """
    exams = reg["examination"]
    if selected:
        structures = network["kanal"].select("obj_id").union(network["normschacht"].select("obj_id"))
        exams = exams.join(structures.withColumnRenamed("obj_id", "fk_wastewater_structure"),
                           "fk_wastewater_structure", "left_semi")
    current = latest_rows(reg["damage"])
    if quarantine_dir:
        # Both the unknown inspections and the flagged rows are found from it.
        current = write_table(current, quarantine_dir + "/current")
    flagged = reject_orphans(current, "fk_examination", exams)
    if quarantine_dir:
        flagged = write_table(flagged, quarantine_dir + "/flagged")
        write_table(flagged.where(~F.col("kept")).drop("kept"), quarantine_dir + "/quarantine")
    damages = flagged.where(F.col("kept")).drop("kept")
    return {"untersuchung": exams, "kanalschaden": damages}


# Reference columns per class and the classes their targets must be exported in.
REFERENCE_SCOPE = {
    "kanal": {"fk_owner": ["organisation"], "fk_operator": ["organisation"]},
    "normschacht": {"fk_owner": ["organisation"], "fk_operator": ["organisation"]},
    "abwasserknoten": {"fk_wastewater_structure": ["kanal", "normschacht"]},
    "haltung": {"fk_wastewater_structure": ["kanal", "normschacht"],
                "fk_reach_point_from": ["haltungspunkt"], "fk_reach_point_to": ["haltungspunkt"]},
    "haltungspunkt": {"fk_wastewater_networkelement": ["abwasserknoten", "haltung"]},
    "untersuchung": {"fk_reach_point": ["haltungspunkt"], "fk_wastewater_structure": ["kanal", "normschacht"]},
}


def null_references_outside(dataset: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Null every optional reference whose target is not part of the transfer.

    The distinct values of all references are looked up together, so each class is read once for its
    references and once for its keys.
    """
    scopes = {cls: {col: "/".join(targets) for col, targets in refs.items()}
              for cls, refs in REFERENCE_SCOPE.items() if cls in dataset}
    values = [dataset[cls].select(F.inline(F.array(*[
        F.struct(F.lit(scope).alias("_scope"), F.col(col).alias("_v")) for col, scope in refs.items()])))
        for cls, refs in scopes.items()]
    served: dict[str, set[str]] = {}
    for scope in {scope for refs in scopes.values() for scope in refs.values()}:
        for target in scope.split("/"):
            served.setdefault(target, set()).add(scope)
    keys = [dataset[target].select(F.explode(F.array(*map(F.lit, sorted(names)))).alias("_scope"), F.col("obj_id").alias("_v"))
            for target, names in served.items()]
    named = reduce(DataFrame.unionByName, values).where("_v IS NOT NULL").distinct()
    missing = bounded_broadcast(materialize(named.join(
        reduce(DataFrame.unionByName, keys), ["_scope", "_v"], "left_anti").withColumn("_missing", F.lit(True))))
    out = dict(dataset)
    for cls, refs in scopes.items():
        for col, scope in refs.items():
            df, unknown = out[cls], missing.where(F.col("_scope") == scope).select("_v", "_missing")
            kept = F.when(F.col("_missing").isNull(), F.col(col)).alias(col)
            out[cls] = df.join(unknown, df[col] == unknown["_v"], "left").select(
                *[kept if c == col else df[c] for c in df.columns])
    return out


def catalogue(dataset: dict[str, DataFrame], baskets: bool = False) -> DataFrame:
    """``(exchange_class, obj_id[, t_basket])``: one row per exported object."""
    specs = {s.exchange_class: s for s in X.KEK_CLASSES}
    out = None
    for cls, df in dataset.items():
        cols = [F.lit(cls).alias("exchange_class"), F.col("obj_id")]
        if baskets:
            cols.append(F.lit(specs[cls].basket).alias("t_basket"))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def encode_class(df: DataFrame, spec: X.ClassSpec, value_list: DataFrame, organisation: DataFrame,
                 key: str = "obj_id", targets: dict[str, list[str]] | None = None) -> DataFrame:
    """Transfer lines ``(topic, bid, class_tag, tid, line)`` of one class.

    With ``targets``, the classes that each reference column may name, references are left out of
    the line and returned with ``exchange_class`` and ``obj_id`` as rows' ``refs``, for
    :func:`rivulet.operators.references.resolve_references`.

    Codes are decoded through broadcast code lists (bounded by the model); provenance
    names the data owner and provider when they are known organisations, else "unknown".
    """
    rows, refs = df, []
    body = [xtf.text_element("OBJ_ID", F.col(key))] if spec.provenance else []
    for i, fdef in enumerate(spec.fields):
        name, kind, col = fdef[0], fdef[1], fdef[2]
        if kind == "code":
            codes = code_list(value_list, fdef[3]).select(F.col("code").alias(f"_c{i}"), F.col("_label").alias(f"_l{i}"))
            rows = rows.join(bounded_broadcast(codes, whole=value_list), rows[col] == codes[f"_c{i}"], "left").drop(f"_c{i}")
            body.append(xtf.text_element(name, F.col(f"_l{i}")))
        elif kind == "text":
            body.append(xtf.text_element(name, F.col(col)))
        elif kind == "ref" and targets is not None:
            refs.append(F.struct(F.lit(col).alias("reference"), F.lit(name).alias("element"), F.col(col).alias("value"),
                                 F.array(*map(F.lit, targets[col])).alias("classes")))
        elif kind == "ref":
            body.append(xtf.ref_element(name, F.col(col)))
        elif kind == "date":
            body.append(xtf.text_element(name, T.exchange_date(F.col(col))))
        elif kind == "coord":
            body.append(xtf.coord_element(name, F.col(col)))
        elif kind == "polyline":
            body.append(xtf.polyline_element(name, F.col(col)))
        elif kind == "surface":
            body.append(xtf.surface_element(name, F.col(col)))
    if spec.provenance:
        known = organisation.select(F.col("obj_id").alias("_org")).distinct()
        rows = (rows.join(known.withColumnRenamed("_org", "_owner"), rows["fk_dataowner"] == F.col("_owner"), "left")
                .join(known.withColumnRenamed("_org", "_provider"), rows["fk_provider"] == F.col("_provider"), "left"))
        meta = F.concat(
            F.lit(f"<Metaattribute><{X.METAATTRIBUTE}>"),
            xtf.text_element("Datenherr", F.coalesce(F.col("_owner"), F.lit("unknown"))),
            xtf.text_element("Datenlieferant", F.coalesce(F.col("_provider"), F.lit("unknown"))),
            F.coalesce(xtf.text_element("Letzte_Aenderung", T.exchange_date(F.col("last_modification"))), F.lit("")),
            F.lit(f"</{X.METAATTRIBUTE}></Metaattribute>"))
        body.insert(1, meta)
    extra = [] if targets is None else [
        F.lit(spec.exchange_class).alias("exchange_class"), F.col(key).cast("string").alias("obj_id"),
        F.array(*refs).cast("array<struct<reference:string,element:string,value:string,classes:array<string>>>").alias("refs")]
    return rows.select(*extra, F.lit(spec.topic).alias("topic"), F.lit(f"basket{spec.basket}").alias("bid"),
                       F.lit(spec.tag).alias("class_tag"), F.col(key).cast("string").alias("tid"),
                       xtf.object_line(spec.tag, F.col(key).cast("string"), body).alias("line"))


def encode_dataset(dataset: dict[str, DataFrame], specs: list[X.ClassSpec], reg: Register) -> DataFrame:
    lines = None
    for spec in specs:
        if spec.exchange_class not in dataset:
            continue
        part = encode_class(dataset[spec.exchange_class], spec, reg["value_list"], reg["organisation"])
        lines = part if lines is None else lines.unionByName(part)
    return lines


def _object_refs(spark: SparkSession, path: str, specs) -> DataFrame:
    """``(class_tag, tid, _refs array<struct<column, value>>)`` of every object in the files.

    With class specs, the lines of a written document are read once in the JVM; without, any
    files are cut into objects. References are taken from the raw XML.
    """
    objects = xtf.read_objects(spark, path) if specs is None else xtf.part_lines(spark, path, [s.tag for s in specs])
    # Cutting the text is much faster than searching it for whole elements.
    refs = G.consecutive_pairs(F.split("xml", ' REF="'), lambda before, after: F.struct(
        F.substring_index(before, "<", -1).alias("column"), xtf.plain_text(F.substring_index(after, '"', 1)).alias("value")))
    refs = F.filter(refs, lambda r: r.getField("column").rlike(r"^\w+$"))
    return objects.select("class_tag", "tid", refs.alias("_refs"))


def validate_transfer(spark: SparkSession, path: str, specs=None) -> DataFrame:
    """Read a written transfer back and report ``(severity, class_name, obj_id, column, rule, message)``:
    repeated transfer ids and references that resolve to no object of the transfer.

    ``specs`` names the classes of a transfer that :func:`rivulet.sources.xtf.write_transfer` wrote;
    without them any transfer is read.
    """
    # One read of the files feeds both checks.
    objects = materialize(_object_refs(spark, path, specs))
    repeated = objects.groupBy("tid").agg(F.count(F.lit(1)).alias("n"), F.min("class_tag").alias("class_tag")).where(
        F.col("n") > 1).select(F.lit("error").alias("severity"), F.col("class_tag").alias("class_name"),
                               F.col("tid").alias("obj_id"), F.lit(None).cast("string").alias("column"),
                               F.lit("unique_tid").alias("rule"), F.lit("transfer id repeated").alias("message"))
    refs = objects.select("class_tag", "tid", F.explode("_refs").alias("_r")).select(
        "class_tag", "tid", F.col("_r.column").alias("column"), F.col("_r.value").alias("value"))
    known = objects.select(F.col("tid").alias("value")).distinct()
    dangling = refs.join(known, "value", "left_anti").select(
        F.lit("error").alias("severity"), F.col("class_tag").alias("class_name"), F.col("tid").alias("obj_id"),
        "column", F.lit("reference").alias("rule"), F.concat(F.lit("no object "), F.col("value")).alias("message"))
    return repeated.unionByName(dangling)


def export(spark: SparkSession, reg: Register, profile: str, selected: bool, out_dir: str) -> DataFrame:
    """Build, write and check one export; returns its transfer lines (stored once, by column: most
    of their readers need no text).

    A KEK export also writes the SIA405 transfer of the same dataset from the same lines.
    """
    # The selection feeds every class and every reference scope: compute it once.
    elements = materialize(plan_subset.elements(reg)) if selected else None
    dataset = network_dataset(reg, elements)
    specs = X.SIA405_CLASSES
    if profile == "kek":
        dataset.update(inspection_dataset(reg, dataset, selected, f"{out_dir}/damages"))
        specs = X.KEK_CLASSES
    dataset = null_references_outside(dataset)
    lines = write_table(encode_dataset(dataset, specs, reg), output_dir(spark, "transfer_lines"))
    n_files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    outputs = [(profile, lines, [X.MODEL_KEK, X.MODEL_SIA405, X.MODEL_BASE] if profile == "kek"
                else [X.MODEL_SIA405, X.MODEL_BASE], specs)]
    if profile == "kek":
        sia_tags = [s.tag for s in X.SIA405_CLASSES]
        outputs.append(("sia405", lines.where(F.col("class_tag").isin(sia_tags)), [X.MODEL_SIA405, X.MODEL_BASE],
                        X.SIA405_CLASSES))
    for name, part, models, written in outputs:
        xtf.write_transfer(part, f"{out_dir}/{name}.xtf", models, n_files)
        write_table(validate_transfer(spark, f"{out_dir}/{name}.xtf", written), f"{out_dir}/{name}_validation")
    return lines


def lines_catalogue(lines: DataFrame, baskets: bool = False) -> DataFrame:
    """``(exchange_class, obj_id[, t_basket])`` of written transfer lines."""
    specs = X.KEK_CLASSES
    cls = None
    for spec in specs:
        cond = F.col("class_tag") == F.lit(spec.tag)
        cls = F.when(cond, F.lit(spec.exchange_class)) if cls is None else cls.when(cond, F.lit(spec.exchange_class))
    cols = [cls.alias("exchange_class"), F.col("tid").alias("obj_id")]
    if baskets:
        cols.append(F.regexp_extract("bid", r"(\d+)$", 1).cast("int").alias("t_basket"))
    return lines.select(*cols).distinct()


def export_sia405(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full SIA405 export: every organisation, structure (as channel or manhole), node, reach and
    reach point, written as one transfer; returns ``(exchange_class, obj_id)``."""
    reg = Register(spark, register_dir)
    lines = export(spark, reg, "sia405", False, out_dir or output_dir(spark, "export_sia405"))
    return lines_catalogue(lines)


def export_sia405_selection(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """SIA405 export of the main owner's reaches with one-hop neighbours, their structures and reach points."""
    reg = Register(spark, register_dir)
    lines = export(spark, reg, "sia405", True, out_dir or output_dir(spark, "export_sia405_selection"))
    return lines_catalogue(lines)


def export_kek(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full KEK export: the SIA405 network plus inspections and current damages, in baskets;
    returns ``(exchange_class, obj_id, t_basket)``. A SIA405 transfer of the same dataset is
    written beside it."""
    reg = Register(spark, register_dir)
    lines = export(spark, reg, "kek", False, out_dir or output_dir(spark, "export_kek"))
    return lines_catalogue(lines, baskets=True)


def export_kek_selection(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """KEK export of the selection: the selected network plus inspections of exported structures
    and their current damages."""
    reg = Register(spark, register_dir)
    lines = export(spark, reg, "kek", True, out_dir or output_dir(spark, "export_kek_selection"))
    return lines_catalogue(lines, baskets=True)


def summarize_baskets(spark: SparkSession, register_dir: str) -> DataFrame:
    """Object count and key range per basket of a full KEK export."""
    reg = Register(spark, register_dir)
    dataset = network_dataset(reg)
    dataset.update(inspection_dataset(reg, dataset, False, None))
    cat = catalogue(dataset, baskets=True)
    return cat.groupBy("t_basket").agg(F.count(F.lit(1)).alias("n_objects"), F.min("obj_id").alias("min_obj_id"),
                                       F.max("obj_id").alias("max_obj_id"))


EXPORT_SIA405_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'organisation' AS exchange_class, obj_id FROM organisation
  UNION ALL SELECT 'kanal', obj_id FROM ww_structure WHERE obj_id IN (SELECT obj_id FROM channel)
  UNION ALL SELECT 'normschacht', obj_id FROM ww_structure WHERE obj_id IN (SELECT obj_id FROM manhole)
  UNION ALL SELECT 'abwasserknoten', obj_id FROM ww_node
  UNION ALL SELECT 'haltung', obj_id FROM reach
  UNION ALL SELECT 'haltungspunkt', obj_id FROM reach_point)
"""

_SELECTION_SQL = f"""
WITH el AS ({plan_subset.EXPAND_SELECTION_SQL}),
n AS (SELECT obj_id, fk_wastewater_structure FROM ww_node WHERE obj_id IN (SELECT obj_id FROM el)),
r AS (SELECT obj_id, fk_wastewater_structure, fk_reach_point_from, fk_reach_point_to FROM reach
      WHERE obj_id IN (SELECT obj_id FROM el)),
s AS (SELECT obj_id FROM ww_structure WHERE obj_id IN (SELECT fk_wastewater_structure FROM n UNION ALL
                                                       SELECT fk_wastewater_structure FROM r)),
net AS (
  SELECT 'organisation' AS exchange_class, obj_id FROM organisation
  UNION ALL SELECT 'kanal', obj_id FROM s WHERE obj_id IN (SELECT obj_id FROM channel)
  UNION ALL SELECT 'normschacht', obj_id FROM s WHERE obj_id IN (SELECT obj_id FROM manhole)
  UNION ALL SELECT 'abwasserknoten', obj_id FROM n
  UNION ALL SELECT 'haltung', obj_id FROM r
  UNION ALL SELECT 'haltungspunkt', obj_id FROM reach_point
            WHERE obj_id IN (SELECT fk_reach_point_from FROM r UNION ALL SELECT fk_reach_point_to FROM r))
"""
EXPORT_SIA405_SELECTION_SQL = _SELECTION_SQL + "SELECT DISTINCT * FROM net"

_LATEST_DAMAGE = """(SELECT * FROM damage
  QUALIFY row_number() OVER (PARTITION BY obj_id ORDER BY last_modification DESC) = 1)"""
EXPORT_KEK_SQL = f"""
SELECT DISTINCT exchange_class, obj_id,
       CASE exchange_class WHEN 'organisation' THEN 2 WHEN 'untersuchung' THEN 5 WHEN 'kanalschaden' THEN 5 ELSE 3 END
       AS t_basket FROM (
  {EXPORT_SIA405_SQL}
  UNION ALL SELECT 'untersuchung', obj_id FROM examination
  UNION ALL SELECT 'kanalschaden', obj_id FROM {_LATEST_DAMAGE} d
            WHERE fk_examination IN (SELECT obj_id FROM examination))
"""
EXPORT_KEK_SELECTION_SQL = _SELECTION_SQL + f""",
ex AS (SELECT obj_id FROM examination WHERE fk_wastewater_structure IN (
         SELECT obj_id FROM net WHERE exchange_class IN ('kanal', 'normschacht'))),
allrows AS (SELECT * FROM net UNION ALL SELECT 'untersuchung', obj_id FROM ex
            UNION ALL SELECT 'kanalschaden', obj_id FROM {_LATEST_DAMAGE} d WHERE fk_examination IN (SELECT obj_id FROM ex))
SELECT DISTINCT exchange_class, obj_id,
       CASE exchange_class WHEN 'organisation' THEN 2 WHEN 'untersuchung' THEN 5 WHEN 'kanalschaden' THEN 5 ELSE 3 END
       AS t_basket FROM allrows
"""
SUMMARIZE_BASKETS_SQL = f"""
SELECT t_basket, count(*) AS n_objects, min(obj_id) AS min_obj_id, max(obj_id) AS max_obj_id
FROM ({EXPORT_KEK_SQL}) GROUP BY t_basket
"""


def compare_export_counts(spark: SparkSession, register_dir: str) -> DataFrame:
    """Both sides of a full KEK export counted per exchange class, so losses show:
    ``(exchange_class, n_register, n_exported, n_left_out)``.

    The register side counts the application rows a class is made from (subclass rows,
    distinct damages); the export side counts exported objects. Subclass rows without a
    structure row and damages without their inspection are left out.
    """
    reg = Register(spark, register_dir)
    dataset = network_dataset(reg)
    dataset.update(inspection_dataset(reg, dataset, False, None))
    exported = catalogue(dataset).groupBy("exchange_class").agg(F.count(F.lit(1)).alias("n_exported"))
    sources = {"organisation": reg["organisation"], "kanal": reg["channel"], "normschacht": reg["manhole"],
               "abwasserknoten": reg["ww_node"], "haltung": reg["reach"], "haltungspunkt": reg["reach_point"],
               "untersuchung": reg["examination"], "kanalschaden": reg["damage"]}
    held = None
    for cls, df in sources.items():
        part = df.select(F.lit(cls).alias("exchange_class"), "obj_id").distinct()
        held = part if held is None else held.unionByName(part)
    counted = held.groupBy("exchange_class").agg(F.count(F.lit(1)).alias("n_register"))
    joined = counted.join(exported, "exchange_class", "left")
    n_exported = F.coalesce(F.col("n_exported"), F.lit(0)).cast("bigint")
    return joined.select("exchange_class", F.col("n_register").cast("bigint"), n_exported.alias("n_exported"),
                         (F.col("n_register") - n_exported).cast("bigint").alias("n_left_out"))


COMPARE_EXPORT_COUNTS_SQL = f"""
WITH held AS (
  SELECT 'organisation' AS exchange_class, count(DISTINCT obj_id) AS n_register FROM organisation
  UNION ALL SELECT 'kanal', count(DISTINCT obj_id) FROM channel
  UNION ALL SELECT 'normschacht', count(DISTINCT obj_id) FROM manhole
  UNION ALL SELECT 'abwasserknoten', count(DISTINCT obj_id) FROM ww_node
  UNION ALL SELECT 'haltung', count(DISTINCT obj_id) FROM reach
  UNION ALL SELECT 'haltungspunkt', count(DISTINCT obj_id) FROM reach_point
  UNION ALL SELECT 'untersuchung', count(DISTINCT obj_id) FROM examination
  UNION ALL SELECT 'kanalschaden', count(DISTINCT obj_id) FROM damage),
exported AS (SELECT exchange_class, count(*) AS n_exported FROM ({EXPORT_KEK_SQL}) GROUP BY 1)
SELECT h.exchange_class, CAST(h.n_register AS BIGINT) AS n_register,
       CAST(coalesce(e.n_exported, 0) AS BIGINT) AS n_exported,
       CAST(h.n_register - coalesce(e.n_exported, 0) AS BIGINT) AS n_left_out
FROM held h LEFT JOIN exported e USING (exchange_class)
"""
