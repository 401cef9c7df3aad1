"""Class mapping jobs: code decoding, hierarchy assembly and splitting, text cleaning,
provenance records and transfer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import text as T
from rivulet.operators import codes as C
from rivulet.operators import hierarchy as H
from rivulet.operators import keys as K
from rivulet.session import materialize, output_dir
from rivulet.sources.register import Register
from rivulet.sources.versioned import write_table

# Text bounds of the exchange model: identifier TEXT*20, remark TEXT*80.
IDENTIFIER_LENGTH = 20
REMARK_LENGTH = 80
# Placeholder name that the bulk repair replaces with the object's own key.
PLACEHOLDER_NAME = "unbekannt"
# Provenance value for an owner or provider that is not a known organisation.
UNKNOWN_ORGANISATION = "unknown"
NETWORK_KEY_TABLES = ["organisation", "ww_structure", "ww_node", "reach", "reach_point"]


def decode_structure_status(spark: SparkSession, register_dir: str) -> DataFrame:
    """Each structure's status code with its German label; unknown or null codes give null."""
    reg = Register(spark, register_dir)
    s = reg["ww_structure"].select("obj_id", "status")
    return C.decode(s, "status", reg["value_list"], "ww_structure.status", "status_label")


DECODE_STRUCTURE_STATUS_SQL = """
SELECT s.obj_id, s.status, v.value_de AS status_label
FROM ww_structure s
LEFT JOIN (SELECT code, min(value_de) AS value_de FROM value_list WHERE list_name = 'ww_structure.status' GROUP BY code) v
  ON v.code = s.status
"""


def build_label_lookup(spark: SparkSession, register_dir: str) -> DataFrame:
    """Label-to-code map for import: each distinct label of each list with its smallest code."""
    return C.label_lookup(Register(spark, register_dir)["value_list"])


BUILD_LABEL_LOOKUP_SQL = """
SELECT list_name, value_de AS label, min(code) AS code FROM value_list WHERE value_de IS NOT NULL GROUP BY 1, 2
"""


def flatten_channels(spark: SparkSession, register_dir: str) -> DataFrame:
    """Concrete channel rows: channel columns plus their parent structure's columns."""
    reg = Register(spark, register_dir)
    out = H.flatten_hierarchy([
        (reg["channel"], ["usage_current", "function_hierarchic", "pipe_length"]),
        (reg["ww_structure"], ["identifier", "status", "year_of_construction", "fk_owner", "fk_operator"])])
    return out.select("obj_id", "identifier", "status", "year_of_construction", "fk_owner", "fk_operator",
                      "usage_current", "function_hierarchic", "pipe_length")


FLATTEN_CHANNELS_SQL = """
SELECT c.obj_id, s.identifier, s.status, s.year_of_construction, s.fk_owner, s.fk_operator,
       c.usage_current, c.function_hierarchic, c.pipe_length
FROM channel c JOIN ww_structure s ON s.obj_id = c.obj_id
"""


def flatten_manholes(spark: SparkSession, register_dir: str) -> DataFrame:
    """Concrete manhole rows: manhole columns plus their parent structure's columns."""
    reg = Register(spark, register_dir)
    out = H.flatten_hierarchy([
        (reg["manhole"], ["dimension1", "dimension2", "function", "material"]),
        (reg["ww_structure"], ["identifier", "status", "year_of_construction", "fk_owner"])])
    return out.select("obj_id", "identifier", "status", "year_of_construction", "fk_owner",
                      "dimension1", "dimension2", "function", "material")


FLATTEN_MANHOLES_SQL = """
SELECT m.obj_id, s.identifier, s.status, s.year_of_construction, s.fk_owner,
       m.dimension1, m.dimension2, m."function", m.material
FROM manhole m JOIN ww_structure s ON s.obj_id = m.obj_id
"""


def resolve_concrete_type(spark: SparkSession, register_dir: str) -> DataFrame:
    """Each structure tagged with the first subclass table holding its key (channel, then manhole)."""
    reg = Register(spark, register_dir)
    base = reg["ww_structure"].select("obj_id")
    return H.resolve_concrete_type(base, {"channel": reg["channel"], "manhole": reg["manhole"]})


RESOLVE_CONCRETE_TYPE_SQL = """
SELECT obj_id, CASE WHEN obj_id IN (SELECT obj_id FROM channel) THEN 'channel'
                    WHEN obj_id IN (SELECT obj_id FROM manhole) THEN 'manhole' END AS t_type
FROM ww_structure
"""


def structures_without_subclass(spark: SparkSession, register_dir: str) -> DataFrame:
    """Structures with neither a channel nor a manhole row."""
    reg = Register(spark, register_dir)
    return H.exclude_subclasses(reg["ww_structure"].select("obj_id"), [reg["channel"], reg["manhole"]])


STRUCTURES_WITHOUT_SUBCLASS_SQL = """
SELECT obj_id FROM ww_structure s
WHERE NOT EXISTS (SELECT 1 FROM channel c WHERE c.obj_id = s.obj_id)
  AND NOT EXISTS (SELECT 1 FROM manhole m WHERE m.obj_id = s.obj_id)
"""

CHANNEL_LEVELS = [("ww_structure", ["identifier", "status"]), ("channel", ["usage_current", "pipe_length"])]


def split_hierarchy(spark: SparkSession, register_dir: str) -> DataFrame:
    """Wide channel rows stored as one row per inheritance level, as import writes them."""
    return H.split_hierarchy(flatten_channels(spark, register_dir), CHANNEL_LEVELS)


SPLIT_HIERARCHY_SQL = f"""
WITH c AS ({FLATTEN_CHANNELS_SQL})
SELECT 'ww_structure' AS level, obj_id,
       'identifier=' || coalesce(identifier, '') || ';status=' || coalesce(CAST(status AS VARCHAR), '') AS attrs FROM c
UNION ALL
SELECT 'channel', obj_id, 'usage_current=' || coalesce(CAST(usage_current AS VARCHAR), '')
       || ';pipe_length=' || coalesce(CAST(pipe_length AS VARCHAR), '') FROM c
"""


def repair_placeholder_names(spark: SparkSession, register_dir: str) -> DataFrame:
    """Structure names equal to the placeholder become the structure's own key."""
    s = Register(spark, register_dir)["ww_structure"]
    fixed = F.when(F.col("identifier") == F.lit(PLACEHOLDER_NAME), F.col("obj_id")).otherwise(F.col("identifier"))
    return s.select("obj_id", fixed.alias("identifier"))


REPAIR_PLACEHOLDER_NAMES_SQL = """
SELECT obj_id, CASE WHEN identifier = 'unbekannt' THEN obj_id ELSE identifier END AS identifier FROM ww_structure
"""


def normalize_blanks(spark: SparkSession, register_dir: str) -> DataFrame:
    """Mandatory identifier: null to ""; optional remark: "" to null; nothing trimmed."""
    s = Register(spark, register_dir)["ww_structure"]
    return s.select("obj_id", T.mandatory_text("identifier").alias("identifier"),
                    T.optional_text("remark").alias("remark"))


NORMALIZE_BLANKS_SQL = """
SELECT obj_id, coalesce(identifier, '') AS identifier, nullif(remark, '') AS remark FROM ww_structure
"""


def truncate_texts(spark: SparkSession, register_dir: str) -> DataFrame:
    """Identifier and remark cut to the model's bounds (code points as stored)."""
    s = Register(spark, register_dir)["ww_structure"]
    return s.select("obj_id", T.truncate_text("identifier", IDENTIFIER_LENGTH).alias("identifier"),
                    T.truncate_text("remark", REMARK_LENGTH).alias("remark"))


TRUNCATE_TEXTS_SQL = """
SELECT obj_id, substring(identifier, 1, 20) AS identifier, substring(remark, 1, 80) AS remark FROM ww_structure
"""


def provenance(df: DataFrame, organisation: DataFrame) -> DataFrame:
    """Provenance record per object: data owner and provider ids (or "unknown"), change date, t_seq 0."""
    known = organisation.select(F.col("obj_id").alias("_org")).where(F.col("_org").isNotNull()).distinct()
    owners = known.select(F.col("_org").alias("_owner"))
    providers = known.select(F.col("_org").alias("_provider"))
    joined = (df.join(owners, df["fk_dataowner"] == owners["_owner"], "left")
              .join(providers, df["fk_provider"] == providers["_provider"], "left"))
    return joined.select(
        df["obj_id"],
        F.coalesce(F.col("_owner"), F.lit(UNKNOWN_ORGANISATION)).alias("datenherr"),
        F.coalesce(F.col("_provider"), F.lit(UNKNOWN_ORGANISATION)).alias("datenlieferant"),
        T.exchange_date(df["last_modification"]).alias("letzte_aenderung"),
        F.lit(0).alias("t_seq"))


def emit_provenance(spark: SparkSession, register_dir: str) -> DataFrame:
    """Provenance record of every reach in exchange form."""
    reg = Register(spark, register_dir)
    reach = reg["reach"].select("obj_id", "fk_dataowner", "fk_provider", "last_modification")
    return provenance(reach, reg["organisation"])


EMIT_PROVENANCE_SQL = """
SELECT r.obj_id,
  CASE WHEN r.fk_dataowner IN (SELECT obj_id FROM organisation) THEN r.fk_dataowner ELSE 'unknown' END AS datenherr,
  CASE WHEN r.fk_provider IN (SELECT obj_id FROM organisation) THEN r.fk_provider ELSE 'unknown' END AS datenlieferant,
  strftime(r.last_modification, '%Y%m%d') AS letzte_aenderung, 0 AS t_seq
FROM reach r
"""


def network_key_map(reg: Register) -> DataFrame:
    return K.assign_surrogate_keys(reg.tables(NETWORK_KEY_TABLES))


def assign_surrogate_keys(spark: SparkSession, register_dir: str) -> DataFrame:
    """Dense transfer keys 0..n-1 over the network tables, materialised for later rewriting."""
    return materialize(network_key_map(Register(spark, register_dir)))


KEY_MAP_SQL = """
SELECT root_class, obj_id, row_number() OVER (ORDER BY root_class, obj_id) - 1 AS t_id FROM (
  SELECT DISTINCT 'organisation' AS root_class, obj_id FROM organisation WHERE obj_id IS NOT NULL
  UNION SELECT DISTINCT 'ww_structure', obj_id FROM ww_structure WHERE obj_id IS NOT NULL
  UNION SELECT DISTINCT 'ww_node', obj_id FROM ww_node WHERE obj_id IS NOT NULL
  UNION SELECT DISTINCT 'reach', obj_id FROM reach WHERE obj_id IS NOT NULL
  UNION SELECT DISTINCT 'reach_point', obj_id FROM reach_point WHERE obj_id IS NOT NULL)
"""
ASSIGN_SURROGATE_KEYS_SQL = KEY_MAP_SQL


def reach_refs_to_surrogates(reg: Register, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    reach = reg["reach"].select("obj_id", "fk_reach_point_from", "fk_reach_point_to")
    own = keys.where(F.col("root_class") == F.lit("reach")).select("obj_id", "t_id")
    with_own = reach.join(own, "obj_id", "left")
    rows, issues = K.refs_to_surrogates(
        with_own, {"fk_reach_point_from": "from_tid", "fk_reach_point_to": "to_tid"}, keys, "reach_point")
    return rows.select("obj_id", "t_id", "from_tid", "to_tid"), issues


def refs_to_surrogates(spark: SparkSession, register_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each reach's reach-point references rewritten to transfer keys; unresolved ones are reported.

    The issue rows are written to ``out_dir/issues`` (a fresh run folder by default).
    """
    reg = Register(spark, register_dir)
    keys = assign_surrogate_keys(spark, register_dir)
    rows, issues = reach_refs_to_surrogates(reg, keys)
    target = out_dir or output_dir(spark, "refs_to_surrogates")
    write_table(issues.select(F.lit("error").alias("severity"), F.lit("reach").alias("class_name"), "obj_id",
                              "column", F.lit("reference").alias("rule"),
                              F.concat(F.lit("no reach_point "), F.col("value")).alias("message")),
                f"{target}/issues")
    return rows


REFS_TO_SURROGATES_SQL = f"""
WITH k AS ({KEY_MAP_SQL})
SELECT r.obj_id, own.t_id, f.t_id AS from_tid, t.t_id AS to_tid FROM reach r
LEFT JOIN k own ON own.root_class = 'reach' AND own.obj_id = r.obj_id
LEFT JOIN k f ON f.root_class = 'reach_point' AND f.obj_id = r.fk_reach_point_from
LEFT JOIN k t ON t.root_class = 'reach_point' AND t.obj_id = r.fk_reach_point_to
"""


def refs_to_business_keys(spark: SparkSession, register_dir: str) -> DataFrame:
    """Transfer-key references turned back into business keys, as import does."""
    reg = Register(spark, register_dir)
    keys = assign_surrogate_keys(spark, register_dir)
    rows, _ = reach_refs_to_surrogates(reg, keys)
    back = K.refs_to_business_keys(rows, {"from_tid": "fk_reach_point_from", "to_tid": "fk_reach_point_to"},
                                   keys, "reach_point")
    return back.select("obj_id", "fk_reach_point_from", "fk_reach_point_to")


REFS_TO_BUSINESS_KEYS_SQL = f"""
WITH k AS ({KEY_MAP_SQL}), s AS ({REFS_TO_SURROGATES_SQL})
SELECT s.obj_id, f.obj_id AS fk_reach_point_from, t.obj_id AS fk_reach_point_to FROM s
LEFT JOIN k f ON f.root_class = 'reach_point' AND f.t_id = s.from_tid
LEFT JOIN k t ON t.root_class = 'reach_point' AND t.t_id = s.to_tid
"""


def explode_polygons(spark: SparkSession, register_dir: str) -> DataFrame:
    """One child row per member polygon of a structure's detail geometry:
    ``(obj_id, part_no, n_vertices)``, part_no 0-based, vertices of the part's outer ring."""
    structure = Register(spark, register_dir)["ww_structure"].where(F.col("detail_geometry").isNotNull())
    parts = structure.select("obj_id", F.posexplode("detail_geometry.parts").alias("part_no", "_part"))
    return parts.select("obj_id", F.col("part_no").cast("int"),
                        F.coalesce(F.size(F.try_element_at("_part", F.lit(1))), F.lit(0)).cast("int").alias("n_vertices"))


EXPLODE_POLYGONS_SQL = """
SELECT obj_id, CAST(i - 1 AS INTEGER) AS part_no, CAST(coalesce(len(detail_geometry.parts[i][1]), 0) AS INTEGER) AS n_vertices
FROM (SELECT obj_id, detail_geometry, generate_subscripts(detail_geometry.parts, 1) AS i
      FROM ww_structure WHERE detail_geometry IS NOT NULL)
"""
