"""Schemas of the application tables of the sewer and drinking-water registers.

Every table is read with its declared schema, so a scan never infers types and
column pruning reaches the Parquet reader.
"""

from __future__ import annotations

# Geometry: part -> ring -> vertex; ``arc`` marks the middle vertex of a circular arc,
# ``z`` is null in 2D.
GEOMETRY = (
    "STRUCT<kind: STRING, srid: INT, parts: ARRAY<ARRAY<ARRAY<"
    "STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE, arc: BOOLEAN>>>>>"
)

_PROVENANCE = [("fk_dataowner", "STRING"), ("fk_provider", "STRING"), ("last_modification", "TIMESTAMP_NTZ")]

TABLES: dict[str, list[tuple[str, str]]] = {
    "organisation": [
        ("obj_id", "STRING"), ("identifier", "STRING"), ("remark", "STRING"), ("uid", "STRING"),
        ("org_kind", "STRING"), *_PROVENANCE,
    ],
    "value_list": [
        ("list_name", "STRING"), ("code", "INT"), ("value_de", "STRING"), ("value_en", "STRING"),
        ("abbr", "STRING"), ("active", "BOOLEAN"),
    ],
    "ww_structure": [
        ("obj_id", "STRING"), ("identifier", "STRING"), ("remark", "STRING"), ("status", "INT"),
        ("year_of_construction", "INT"), ("gross_costs", "DECIMAL(12,2)"), ("fk_owner", "STRING"),
        ("fk_operator", "STRING"), ("fk_dataowner", "STRING"), ("fk_provider", "STRING"),
        ("last_modification", "TIMESTAMP_NTZ"), ("detail_geometry", GEOMETRY),
    ],
    "channel": [
        ("obj_id", "STRING"), ("usage_current", "INT"), ("function_hierarchic", "INT"),
        ("pipe_length", "DECIMAL(9,2)"), ("bedding_encasement", "INT"),
    ],
    "manhole": [
        ("obj_id", "STRING"), ("dimension1", "INT"), ("dimension2", "INT"), ("function", "INT"),
        ("material", "INT"),
    ],
    "ww_node": [
        ("obj_id", "STRING"), ("identifier", "STRING"), ("remark", "STRING"),
        ("fk_wastewater_structure", "STRING"), ("bottom_level", "DECIMAL(7,3)"),
        ("backflow_level", "DECIMAL(7,3)"), ("situation_geometry", GEOMETRY), *_PROVENANCE,
    ],
    "reach": [
        ("obj_id", "STRING"), ("identifier", "STRING"), ("remark", "STRING"),
        ("fk_wastewater_structure", "STRING"), ("fk_reach_point_from", "STRING"),
        ("fk_reach_point_to", "STRING"), ("material", "INT"), ("clear_height", "INT"),
        ("length_effective", "DECIMAL(7,2)"), ("progression_geometry", GEOMETRY), *_PROVENANCE,
    ],
    "reach_point": [
        ("obj_id", "STRING"), ("identifier", "STRING"), ("fk_wastewater_networkelement", "STRING"),
        ("level", "DECIMAL(7,3)"), ("outlet_shape", "INT"), ("situation_geometry", GEOMETRY), *_PROVENANCE,
    ],
    "examination": [
        ("obj_id", "STRING"), ("identifier", "STRING"), ("remark", "STRING"), ("kind", "INT"),
        ("time_point", "TIMESTAMP_NTZ"), ("duration", "INT"), ("operator", "STRING"),
        ("from_point_identifier", "STRING"), ("to_point_identifier", "STRING"),
        ("fk_reach_point", "STRING"), ("fk_wastewater_structure", "STRING"),
        ("inspected_length", "DECIMAL(7,2)"), ("recording_type", "INT"), ("videonumber", "STRING"),
        ("cost", "DECIMAL(10,2)"), *_PROVENANCE,
    ],
    "damage": [
        ("obj_id", "STRING"), ("fk_examination", "STRING"), ("distance", "DECIMAL(7,2)"),
        ("channel_damage_code", "INT"), ("single_damage_class", "INT"), ("quantification1", "INT"),
        ("clock_start", "INT"), ("clock_end", "INT"), ("video_counter", "STRING"), ("comments", "STRING"),
        *_PROVENANCE,
    ],
    "water_pipe": [
        ("id", "BIGINT"), ("fk_node_a", "BIGINT"), ("fk_node_b", "BIGINT"), ("fk_material", "INT"),
        ("fk_status", "INT"), ("year", "INT"), ("pressure_nominal", "INT"), ("remark", "STRING"),
        ("_length2d", "DECIMAL(10,2)"), ("geometry", GEOMETRY),
    ],
    "water_valve": [
        ("id", "BIGINT"), ("fk_pipe", "BIGINT"), ("fk_valve_function", "INT"),
        ("fk_valve_actuation", "INT"), ("closed", "BOOLEAN"), ("year", "INT"),
        ("identification", "STRING"), ("geometry", GEOMETRY),
    ],
    # Objects of the further sewer and water classes, told apart by ``table_name``.
    "sewer_object": [
        ("obj_id", "STRING"), ("table_name", "STRING"), ("part_kind", "STRING"), ("identifier", "STRING"),
        ("remark", "STRING"), ("fk_wastewater_structure", "STRING"), *_PROVENANCE,
        ("kind", "STRING"), ("location", "STRING"), ("path", "STRING"), ("class", "STRING"), ("object", "STRING"),
        ("fk_data_media", "STRING"), ("path_relative", "STRING"), ("fk_watercourse", "STRING"),
        ("fk_surface_water_bodies", "STRING"), ("highwater_level", "DECIMAL(7,3)"), ("fk_sector_water_body", "STRING"),
        ("purpose", "STRING"), ("fk_waste_water_treatment_plant", "STRING"), ("fk_water_course_segment", "STRING"),
        ("serial_number", "STRING"), ("fk_measuring_point", "STRING"), ("dimension", "STRING"),
        ("time", "TIMESTAMP_NTZ"), ("value", "DOUBLE"), ("fk_measurement_series", "STRING"),
        ("fk_measuring_device", "STRING"), ("object_kind", "STRING"), ("fk_wastewater_networkelement", "STRING"),
        ("fk_connection_object", "STRING"), ("date", "TIMESTAMP_NTZ"), ("fk_hazard_source", "STRING"),
        ("surface_area", "DECIMAL(8,2)"), ("discharge_coefficient_rw_current", "DECIMAL(5,2)"),
        ("discharge_coefficient_ww_current", "DECIMAL(5,2)"), ("fk_wastewater_networkelement_rw_current", "STRING"),
        ("fk_wastewater_networkelement_ww_current", "STRING"), ("fk_wastewater_networkelement_rw_planned", "STRING"),
        ("fk_wastewater_networkelement_ww_planned", "STRING"), ("perimeter_geometry", GEOMETRY), ("area_set", "STRING"),
        ("perimeter", GEOMETRY), ("elements", "ARRAY<STRING>"),
    ],
    "map_label": [
        ("label_id", "BIGINT"), ("layer", "STRING"), ("obj_id", "STRING"), ("scale", "STRING"), ("label_text", "STRING"),
        ("label_rotation", "DOUBLE"), ("x", "DOUBLE"), ("y", "DOUBLE"),
    ],
    "water_object": [
        ("id", "BIGINT"), ("table_name", "STRING"), ("fk_pipe", "BIGINT"), ("year", "INT"), ("geometry", GEOMETRY),
        ("subscriber_type", "STRING"), ("flow_current", "DOUBLE"), ("cause", "STRING"), ("description", "STRING"),
        ("detection_date", "TIMESTAMP_NTZ"), ("repair_date", "TIMESTAMP_NTZ"), ("underground", "BOOLEAN"),
        ("model_inf", "STRING"), ("model_sup", "STRING"), ("installation_kind", "STRING"), ("name", "STRING"),
        ("storage_total", "DOUBLE"), ("networkseparation", "BOOLEAN"), ("geometry_polygon", GEOMETRY),
    ],
    "transfer_file": [("file_name", "STRING"), ("content", "STRING")],
}

SEWER_TABLES = [
    "organisation", "value_list", "ww_structure", "channel", "manhole", "ww_node", "reach",
    "reach_point", "examination", "damage",
]
WATER_TABLES = ["water_pipe", "water_valve"]


def schema_of(table: str) -> str:
    """DDL schema string of a register table."""
    return ", ".join(f"`{name}` {kind}" for name, kind in TABLES[table])
