"""Exchange profiles and class mappings of the sewer and water transfers.

A class spec lists, per exchange element, how it is computed from the application row:
("text", column), ("code", column, code list), ("ref", column), ("date", column),
("coord" | "polyline" | "surface", geometry column). Names and models are the exchange
models' own and must be written exactly so.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Exchange model names as written in transfer headers (name, version, URI).
MODEL_SIA405 = ("SIA405_ABWASSER_2015_LV95", "17.04.2018", "http://www.sia.ch/405")
MODEL_KEK = ("VSA_KEK_2019_LV95", "20.01.2021", "http://www.vsa.ch/models")
MODEL_BASE = ("SIA405_Base_Abwasser_LV95", "05.10.2018", "http://www.sia.ch/405")
MODEL_DSS = ("DSS_2015_LV95", "30.03.2020", "http://www.vsa.ch/models")
MODEL_WATER = ("SIA405_WASSER_2015_LV95", "05.10.2018", "http://www.sia.ch/405")

# Topics (basket element names).
TOPIC_ADMINISTRATION = "SIA405_Base_Abwasser_LV95.Administration"
TOPIC_SIA405 = "SIA405_ABWASSER_2015_LV95.SIA405_Abwasser"
TOPIC_KEK = "VSA_KEK_2019_LV95.KEK"
TOPIC_DSS = "DSS_2015_LV95.Siedlungsentwaesserung"
TOPIC_WATER = "SIA405_WASSER_2015_LV95.SIA405_Wasser"
# Structure holding provenance inside each object.
METAATTRIBUTE = "SIA405_Base_LV95.Metaattribute"

# Basket numbers of a staged transfer: administration, network, DSS, KEK (dataset 1).
BASKET_ADMINISTRATION = 2
BASKET_NETWORK = 3
BASKET_DSS = 4
BASKET_KEK = 5


@dataclass(frozen=True)
class ClassSpec:
    exchange_class: str           # catalogue name, e.g. "kanal"
    element: str                  # element name in the model, e.g. "Kanal"
    topic: str
    basket: int
    fields: list = field(default_factory=list)
    provenance: bool = True
    also_in: tuple[str, ...] = ()  # further topics in which other senders put objects of the class

    @property
    def tag(self) -> str:
        return f"{self.topic}.{self.element}"

    @property
    def tags(self) -> list[str]:
        """Every element name under which the class is read; :attr:`tag` is the one written."""
        return [f"{topic}.{self.element}" for topic in (self.topic, *self.also_in)]


_STRUCTURE = [
    ("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"),
    ("Status", "code", "status", "ww_structure.status"), ("Baujahr", "text", "year_of_construction"),
    ("Bruttokosten", "text", "gross_costs"), ("EigentuemerRef", "ref", "fk_owner"),
    ("BetreiberRef", "ref", "fk_operator"), ("Detailgeometrie", "surface", "detail_geometry"),
]

ORGANISATION = ClassSpec("organisation", "Organisation", TOPIC_ADMINISTRATION, BASKET_ADMINISTRATION, [
    ("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"), ("UID", "text", "uid"),
], also_in=(TOPIC_SIA405,))
KANAL = ClassSpec("kanal", "Kanal", TOPIC_SIA405, BASKET_NETWORK, _STRUCTURE + [
    ("Nutzungsart_Ist", "code", "usage_current", "channel.usage_current"),
    ("FunktionHierarchisch", "code", "function_hierarchic", "channel.function_hierarchic"),
    ("Rohrlaenge", "text", "pipe_length"),
    ("Bettung_Umhuellung", "code", "bedding_encasement", "manhole.material"),
])
NORMSCHACHT = ClassSpec("normschacht", "Normschacht", TOPIC_SIA405, BASKET_NETWORK, _STRUCTURE + [
    ("Dimension1", "text", "dimension1"), ("Dimension2", "text", "dimension2"),
    ("Funktion", "code", "function", "manhole.function"), ("Material", "code", "material", "manhole.material"),
])
ABWASSERKNOTEN = ClassSpec("abwasserknoten", "Abwasserknoten", TOPIC_SIA405, BASKET_NETWORK, [
    ("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"),
    ("AbwasserbauwerkRef", "ref", "fk_wastewater_structure"), ("Sohlenkote", "text", "bottom_level"),
    ("Rueckstaukote", "text", "backflow_level"), ("Lage", "coord", "situation_geometry"),
])
HALTUNG = ClassSpec("haltung", "Haltung", TOPIC_SIA405, BASKET_NETWORK, [
    ("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"),
    ("AbwasserbauwerkRef", "ref", "fk_wastewater_structure"),
    ("vonHaltungspunktRef", "ref", "fk_reach_point_from"), ("nachHaltungspunktRef", "ref", "fk_reach_point_to"),
    ("Material", "code", "material", "reach.material"), ("Lichte_Hoehe", "text", "clear_height"),
    ("LaengeEffektiv", "text", "length_effective"), ("Verlauf", "polyline", "progression_geometry"),
])
HALTUNGSPUNKT = ClassSpec("haltungspunkt", "Haltungspunkt", TOPIC_SIA405, BASKET_NETWORK, [
    ("Bezeichnung", "text", "identifier"), ("Kote", "text", "level"), ("Auslaufform", "text", "outlet_shape"),
    ("AbwassernetzelementRef", "ref", "fk_wastewater_networkelement"), ("Lage", "coord", "situation_geometry"),
])
UNTERSUCHUNG = ClassSpec("untersuchung", "Untersuchung", TOPIC_KEK, BASKET_KEK, [
    ("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"),
    ("Art", "code", "kind", "examination.kind"), ("Zeitpunkt", "date", "time_point"), ("Dauer", "text", "duration"),
    ("Ausfuehrender", "text", "operator"), ("vonPunktBezeichnung", "text", "from_point_identifier"),
    ("bisPunktBezeichnung", "text", "to_point_identifier"), ("HaltungspunktRef", "ref", "fk_reach_point"),
    ("AbwasserbauwerkRef", "ref", "fk_wastewater_structure"), ("Inspizierte_Laenge", "text", "inspected_length"),
    ("Erfassungsart", "code", "recording_type", "examination.recording_type"),
    ("Videonummer", "text", "videonumber"), ("Kosten", "text", "cost"),
])
KANALSCHADEN = ClassSpec("kanalschaden", "Kanalschaden", TOPIC_KEK, BASKET_KEK, [
    ("UntersuchungRef", "ref", "fk_examination"), ("Distanz", "text", "distance"),
    ("KanalSchadencode", "code", "channel_damage_code", "damage.channel_damage_code"),
    ("Einzelschadenklasse", "code", "single_damage_class", "damage.single_damage_class"),
    ("Quantifizierung1", "text", "quantification1"), ("SchadenlageAnfang", "text", "clock_start"),
    ("SchadenlageEnde", "text", "clock_end"), ("Videozaehlerstand", "text", "video_counter"),
    ("Anmerkung", "text", "comments"),
])
# Labels of plans: what they say, where, at which angle and aligned how.
_LABEL = [("Plantyp", "text", "scale"), ("Textinhalt", "text", "text"), ("TextPos", "coord", "position"),
          ("TextOri", "text", "rotation"), ("TextHAli", "text", "hali"), ("TextVAli", "text", "vali")]
HALTUNG_TEXT = ClassSpec("haltung_text", "Haltung_Text", TOPIC_SIA405, BASKET_NETWORK,
                         [*_LABEL, ("HaltungRef", "ref", "labelled")], provenance=False)
ABWASSERBAUWERK_TEXT = ClassSpec("abwasserbauwerk_text", "Abwasserbauwerk_Text", TOPIC_SIA405, BASKET_NETWORK,
                                 [*_LABEL, ("AbwasserbauwerkRef", "ref", "labelled")], provenance=False)
SIA405_CLASSES = [ORGANISATION, KANAL, NORMSCHACHT, ABWASSERKNOTEN, HALTUNG, HALTUNGSPUNKT]
KEK_CLASSES = SIA405_CLASSES + [UNTERSUCHUNG, KANALSCHADEN]

# Water transfer classes (no provenance in the water model's staging; keys are "ch" + t_id).
LEITUNG = ClassSpec("leitung", "Leitung", TOPIC_WATER, 1, [
    ("Material", "code", "fk_material", "water_pipe.material"), ("Zustand", "code", "fk_status", "water_pipe.status"),
    ("Baujahr", "text", "year"), ("Druckstufe", "text", "pressure_nominal"), ("Bemerkung", "text", "remark"),
    ("Laenge", "text", "length_2d"), ("Geometrie", "polyline", "geometry"),
], provenance=False)
ABSPERRORGAN = ClassSpec("absperrorgan", "Absperrorgan", TOPIC_WATER, 1, [
    ("Art", "code", "fk_valve_function", "water_valve.function"),
    ("Antrieb", "code", "fk_valve_actuation", "water_valve.actuation"),
    ("Schaltzustand", "text", "schaltzustand"), ("Baujahr", "text", "year"), ("Bezeichnung", "text", "identification"),
    ("Hoehe", "text", "height"), ("Geometrie", "coord", "geometry"),
], provenance=False)
WATER_CLASSES = [LEITUNG, ABSPERRORGAN]

# Drainage-planning (DSS) transfer: organisations by kind, the network, maintenance events
# and their links to structures, all in one basket.
ORGANISATION_KINDS = {
    "municipality": "Gemeinde", "canton": "Kanton", "waste_water_association": "Abwasserverband",
    "private": "Privat", "cooperative": "Genossenschaft_Korporation", "administrative_office": "Amt",
    "waste_water_treatment_plant": "Abwasserreinigungsanlage",
}
_ORG_FIELDS = [("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"), ("UID", "text", "uid")]
DSS_ORGANISATIONS = [ClassSpec("organisation", "Organisation", TOPIC_DSS, BASKET_DSS, _ORG_FIELDS)] + [
    ClassSpec(element.lower(), element, TOPIC_DSS, BASKET_DSS, _ORG_FIELDS) for element in ORGANISATION_KINDS.values()]


def _in_topic(spec: ClassSpec, topic: str, basket: int) -> ClassSpec:
    return ClassSpec(spec.exchange_class, spec.element, topic, basket, spec.fields, spec.provenance)


ERHALTUNGSEREIGNIS = ClassSpec("erhaltungsereignis", "Erhaltungsereignis", TOPIC_DSS, BASKET_DSS, [
    ("Bezeichnung", "text", "identifier"), ("Bemerkung", "text", "remark"), ("Zeitpunkt", "date", "time_point"),
    ("Kosten", "text", "cost"), ("Ausfuehrender", "text", "operator"),
])
ERHALTUNGSEREIGNIS_LINK = ClassSpec(
    "erhaltungsereignis_abwasserbauwerkassoc", "Erhaltungsereignis_AbwasserbauwerkAssoc", TOPIC_DSS, BASKET_DSS, [
        ("ErhaltungsereignisRef", "ref", "fk_maintenance_event"),
        ("AbwasserbauwerkRef", "ref", "fk_wastewater_structure"),
    ], provenance=False)
DSS_CLASSES = DSS_ORGANISATIONS + [
    _in_topic(s, TOPIC_DSS, BASKET_DSS) for s in [KANAL, NORMSCHACHT, ABWASSERKNOTEN, HALTUNG, HALTUNGSPUNKT]
] + [ERHALTUNGSEREIGNIS, ERHALTUNGSEREIGNIS_LINK]

# Hydraulic graph of the water transfer: nodes (pipe ends and valves) and the edges
# between them along the split pipes.
HYDRAULISCHER_KNOTEN = ClassSpec("hydraulischer_knoten", "Hydraulischer_Knoten", TOPIC_WATER, 1, [
    ("Name_Nummer", "text", "node_id"), ("Knotentyp", "text", "kind"),
], provenance=False)
HYDRAULISCHER_STRANG = ClassSpec("hydraulischer_strang", "Hydraulischer_Strang", TOPIC_WATER, 1, [
    ("Name_Nummer", "text", "edge_id"), ("von_Hydr_KnotenRef", "ref", "from_ref"), ("bis_Hydr_KnotenRef", "ref", "to_ref"),
    ("LeitungRef", "ref", "leitung_ref"),
], provenance=False)

# Parts of structures (SIA405) by their kind in the register.
STRUCTURE_PARTS = {kind: ClassSpec(element.lower(), element, TOPIC_SIA405, BASKET_NETWORK, [
    ("Bezeichnung", "text", "bezeichnung"), ("Bemerkung", "text", "bemerkung"),
    ("AbwasserbauwerkRef", "ref", "fk_wastewater_structure")]) for kind, element in {
        "cover": "Deckel", "benching": "Bankett", "access_aid": "Einstiegshilfe",
        "dryweather_flume": "Trockenwetterrinne", "dryweather_downspout": "Trockenwetterfallrohr"}.items()}
# The same parts in the drainage-planning transfer.
DSS_PARTS = {kind: _in_topic(spec, TOPIC_DSS, BASKET_DSS) for kind, spec in STRUCTURE_PARTS.items()}

# Media and files of inspections (KEK).
DATENTRAEGER = ClassSpec("datentraeger", "Datentraeger", TOPIC_KEK, BASKET_KEK, [
    ("Bezeichnung", "text", "bezeichnung"), ("Art", "text", "art"), ("Bemerkung", "text", "bemerkung"),
    ("Standort", "text", "location"), ("Pfad", "text", "path")])
DATEI = ClassSpec("datei", "Datei", TOPIC_KEK, BASKET_KEK, [
    ("Bezeichnung", "text", "bezeichnung"), ("Art", "text", "art"), ("Klasse", "text", "class"),
    ("Bemerkung", "text", "bemerkung"), ("Objekt", "text", "objekt"), ("Relativpfad", "text", "path_relative"),
    ("DatentraegerRef", "ref", "fk_data_media")])


def _planning(element: str, *fields: tuple) -> ClassSpec:
    return ClassSpec(element.lower(), element, TOPIC_DSS, BASKET_DSS, list(fields))


_NAME = ("Bezeichnung", "text", "identifier")
# Drainage-planning classes beyond the network, by their table in the register.
PLANNING_CLASSES = {
    "catchment_area": _planning(
        "Einzugsgebiet", _NAME, ("Flaeche", "text", "surface_area"),
        ("Abflussbeiwert_RW_Ist", "text", "discharge_coefficient_rw_current"),
        ("Abflussbeiwert_SW_Ist", "text", "discharge_coefficient_ww_current"), ("Perimeter", "surface", "perimeter_geometry"),
        ("Abwassernetzelement_RW_IstRef", "ref", "fk_wastewater_networkelement_rw_current"),
        ("Abwassernetzelement_SW_IstRef", "ref", "fk_wastewater_networkelement_ww_current"),
        ("Abwassernetzelement_RW_geplantRef", "ref", "fk_wastewater_networkelement_rw_planned"),
        ("Abwassernetzelement_SW_geplantRef", "ref", "fk_wastewater_networkelement_ww_planned")),
    "territory": _planning("Planungszone", _NAME, ("Perimeter", "surface", "perimeter")),
    "water_course_segment": _planning("Gewaesserabschnitt", _NAME),
    "sector_water_body": _planning("Gewaessersektor", _NAME),
    "discharge_point": _planning("Einleitstelle", ("Hochwasserkote", "text", "highwater_level"),
                                 ("GewaessersektorRef", "ref", "fk_sector_water_body")),
    "measuring_point": _planning(
        "Messstelle", _NAME, ("Zweck", "text", "purpose"), ("AbwasserbauwerkRef", "ref", "fk_wastewater_structure"),
        ("AbwasserreinigungsanlageRef", "ref", "fk_waste_water_treatment_plant"),
        ("GewaesserabschnittRef", "ref", "fk_water_course_segment")),
    "measuring_device": _planning("Messgeraet", ("Seriennummer", "text", "serial_number"),
                                  ("MessstelleRef", "ref", "fk_measuring_point")),
    "measurement_series": _planning("Messreihe", ("Dimension", "text", "dimension"), ("MessstelleRef", "ref", "fk_measuring_point")),
    "measurement_result": _planning("Messresultat", ("Zeit", "date", "time"), ("Wert", "text", "value"),
                                    ("MessreiheRef", "ref", "fk_measurement_series"),
                                    ("MessgeraetRef", "ref", "fk_measuring_device")),
    "hazard_source": _planning("Gefahrenquelle", _NAME, ("AnschlussobjektRef", "ref", "fk_connection_object")),
    "accident": _planning("Unfall", ("Bemerkung", "text", "remark"), ("Datum", "date", "date"),
                          ("GefahrenquelleRef", "ref", "fk_hazard_source")),
}

# Water assets beyond pipes and valves: a point, its kind and year, and what only one class has.
WATER_ASSETS = [ClassSpec(element.lower(), element, TOPIC_WATER, 1, [
    ("Art", "text", "art"), ("Name_Nummer", "text", "name"), ("Baujahr", "text", "year"), ("Bemerkung", "text", "description"),
    ("Hoehe", "text", "height"), ("Fassungsvermoegen", "text", "volume_m3"), ("Geometrie", "coord", "geometry"),
    ("Umriss", "surface", "outline")], provenance=False) for element in (
        "Schadenstelle", "Hydrant", "Wasserbehaelter", "Foerderanlage", "Wassergewinnungsanlage", "Anlage", "Hausanschluss",
        "Spezialbauwerk")]
