"""INTERLIS 2.3 transfer files (XTF): writing, reading and model detection.

Writing: objects are encoded to one XML line each in the JVM and sorted over all tasks, each of
which writes a part file. The parts, joined in the order of their names, are one document.

Reading: each object becomes a row ``(file, bid, topic, class_tag, tid, xml)``, and
:func:`parse_objects` types the fragments with ``from_xml``. A single file is streamed by one task
(comments and layout do not matter); the parts of a document are read side by side, line by line.
"""

from __future__ import annotations

import io
import math
import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from xml.parsers import expat
from xml.sax.saxutils import unescape

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import geometry as G
from rivulet.session import materialize
from rivulet.sources.fs import filesystem

NAMESPACE = "http://www.interlis.ch/INTERLIS2.3"
# Characters XML 1.0 does not allow, even escaped.
_XML_FORBIDDEN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FFFE}\\x{FFFF}]"
OBJECT_SCHEMA = "file STRING, bid STRING, topic STRING, class_tag STRING, tid STRING, xml STRING"
HEADER_SCHEMA = "file STRING, models ARRAY<STRING>"
# Class of the row that stands for the unreadable rest of a file; its ``xml`` is the parser's message.
MALFORMED = "malformed"
# Text that a part of a written document holds at most, about: what one task sorts, writes and reads.
PART_BYTES = 64 * 2**20
# Characters that do not stand for themselves in a line.
_XML_SPECIAL = '[&<>"\r\n\t' + _XML_FORBIDDEN[1:]
_REFERENCES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("\r", "&#xD;"), ("\n", "&#xA;"), ("\t", "&#x9;")]


# ---------------------------------------------------------------------------------------------
# Encoding (JVM expressions)


def xml_text(c: Column) -> Column:
    """Escape text for element content or attributes; line breaks become character references,
    so that an object stays on one line. Most texts have nothing to escape and are only searched."""
    def escaped(text: Column) -> Column:
        out = F.regexp_replace(text, _XML_FORBIDDEN, "")
        for raw, ref in _REFERENCES:
            out = F.replace(out, F.lit(raw), F.lit(ref))
        return F.when(text.rlike(_XML_SPECIAL), out).otherwise(text)

    return G.let(c, escaped)


def plain_text(c: Column) -> Column:
    """The text that :func:`xml_text` escaped."""
    for raw, ref in reversed(_REFERENCES):
        c = F.replace(c, F.lit(ref), F.lit(raw))
    return c


def element(name: str, value: Column) -> Column:
    """``<name>value</name>``, or null (left out) when the value is null."""
    return F.concat(F.lit(f"<{name}>"), value, F.lit(f"</{name}>"))


def text_element(name: str, value: Column) -> Column:
    return element(name, xml_text(value.cast("string")))


def ref_element(name: str, value: Column) -> Column:
    """``<name REF="tid"/>``; null or empty references are left out."""
    v = F.nullif(value.cast("string"), F.lit(""))
    return F.concat(F.lit(f'<{name} REF="'), xml_text(v), F.lit('"/>'))


def _coord(v: Column, z: bool) -> Column:
    parts = [element("C1", F.format_string("%.3f", v.getField("x"))),
             element("C2", F.format_string("%.3f", v.getField("y")))]
    if z:
        parts.append(element("C3", F.format_string("%.3f", v.getField("z"))))
    return F.concat_ws("", *parts)


def coord_element(name: str, geom: Column, z: bool = False) -> Column:
    """A point as ``<name><COORD><C1/><C2/></COORD></name>``."""
    v = G.first_vertex(geom)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        element(name, element("COORD", _coord(v, z))))


def _polyline(ring: Column, z: bool) -> Column:
    def vertex(v: Column, i: Column) -> Column:
        prev = F.try_element_at(ring, F.greatest(i, F.lit(1)))  # 1-based: the vertex before index i
        arc_end = (i > F.lit(0)) & F.coalesce(prev.getField("arc"), F.lit(False))
        arc = F.concat(F.lit("<ARC>"), _coord(v, z), element("A1", F.format_string("%.3f", prev.getField("x"))),
                       element("A2", F.format_string("%.3f", prev.getField("y"))), F.lit("</ARC>"))
        return (F.when(F.coalesce(v.getField("arc"), F.lit(False)), F.lit(""))
                .when(arc_end, arc).otherwise(element("COORD", _coord(v, z))))
    return element("POLYLINE", F.array_join(F.transform(ring, vertex), ""))


def polyline_element(name: str, geom: Column, z: bool = False) -> Column:
    """A line as ``<name><POLYLINE>`` with ``COORD`` and ``ARC`` vertices."""
    ring = F.try_element_at(G.rings(geom), F.lit(1))
    return F.when(ring.isNull(), F.lit(None)).otherwise(element(name, _polyline(ring, z)))


def surface_element(name: str, geom: Column, z: bool = False) -> Column:
    """A polygon's first part as ``<name><SURFACE><BOUNDARY><POLYLINE>...``, outer ring first."""
    part = F.try_element_at(geom.getField("parts"), F.lit(1))
    boundaries = F.transform(part, lambda ring: element("BOUNDARY", _polyline(ring, z)))
    return F.when(part.isNull(), F.lit(None)).otherwise(
        element(name, element("SURFACE", F.array_join(boundaries, ""))))


def object_line(class_tag: str, tid: Column, body: Sequence[Column]) -> Column:
    """One object as a single XML line: ``<Model.Topic.Class TID="..">...</..>``."""
    return F.concat(F.lit(f'<{class_tag} TID="'), xml_text(tid), F.lit('">'),
                    F.concat_ws("", *body), F.lit(f"</{class_tag}>"))


# ---------------------------------------------------------------------------------------------
# Writing


def header_lines(models: Sequence[tuple[str, str, str]], sender: str = "rivulet") -> list[str]:
    models_xml = "".join(f'<MODEL NAME="{n}" VERSION="{v}" URI="{u}"/>' for n, v, u in models)
    return ['<?xml version="1.0" encoding="UTF-8"?>',
            f'<TRANSFER xmlns="{NAMESPACE}">',
            f'<HEADERSECTION VERSION="2.3" SENDER="{sender}"><MODELS>{models_xml}</MODELS></HEADERSECTION>',
            "<DATASECTION>"]


FOOTER_LINES = ["</DATASECTION>", "</TRANSFER>"]


def write_transfer(objects: DataFrame, path: str, models: Sequence[tuple[str, str, str]],
                   n_files: int = 8) -> str:
    """Write objects ``(topic, bid, class_tag, tid, line)`` as one XTF document in ordered parts.

    The part files under ``path``, joined in the order of their names, are the document: a header,
    the baskets with their objects by class and transfer id, a footer. A basket may run across
    parts, so any number of tasks writes one document: ``n_files`` or, if their text is long, as many
    as keep each part near :data:`PART_BYTES`. ``objects`` are read several times. With a column ``document``, each of its
    values gets a document of its own under ``path/document=<value>``, in parts as well if it is
    large; all of them are written by one job.
    """
    documents = "document" in objects.columns
    size = objects.agg(F.sum(F.octet_length("line").cast("bigint"))).first()[0] or 0
    n_files = max(n_files, math.ceil(size / PART_BYTES))
    obj = objects.select(
        F.col("document") if documents else F.lit("").alias("document"), F.lit(1).alias("section"), "bid",
        F.lit(1).alias("sub"), "class_tag", "tid", "line", "topic")
    baskets = obj.groupBy("document", "bid", "topic").agg(F.lit("").alias("class_tag"), F.lit("").alias("tid"))
    topic, bid = xml_text(F.col("topic")), xml_text(F.col("bid"))
    tags = F.array(F.struct(F.lit(0).alias("sub"), F.concat(F.lit("<"), topic, F.lit(' BID="'), bid, F.lit('">')).alias("line")),
                   F.struct(F.lit(2).alias("sub"), F.concat(F.lit("</"), topic, F.lit(">")).alias("line")))
    baskets = baskets.select("document", F.lit(1).alias("section"), "bid", "class_tag", "tid", F.inline(tags))
    envelope = F.array(*[F.struct(F.lit(section).alias("section"), F.lit(i).alias("sub"), F.lit(text).alias("line"))
                         for section, texts in ((0, header_lines(models)), (2, FOOTER_LINES)) for i, text in enumerate(texts)])
    ends = obj.select("document").distinct().select("document", F.inline(envelope)).select(
        "*", *[F.lit("").alias(c) for c in ("bid", "class_tag", "tid")])
    order = ["document", "section", "bid", "sub", "class_tag", "tid"]
    ordered = (obj.drop("topic").unionByName(baskets).unionByName(ends)
               .repartitionByRange(n_files, *order).sortWithinPartitions(*order))
    if documents:
        ordered.select("document", "line").write.mode("errorifexists").partitionBy("document").text(path)
    else:
        ordered.select("line").write.mode("errorifexists").text(path)
    return path


def check_documents(spark: SparkSession, path: str, elsewhere: DataFrame | None = None) -> DataFrame:
    """Faults of the documents that :func:`write_transfer` wrote to ``path``, one for each value of
    ``document``: transfer ids that occur twice, and references to no object of their document nor
    to one of those held ``elsewhere`` (``obj_id``).

    Each object is one line of a part file, so one read of the files finds all classes.
    """
    lines = spark.read.schema("value string, document string").text(path).where("value LIKE '% TID=\"%'")
    objects = lines.select("document", F.regexp_extract("value", '^<([^ ]+) TID="([^"]*)"', 1).alias("class_name"),
                           F.regexp_extract("value", '^<([^ ]+) TID="([^"]*)"', 2).alias("obj_id"),
                           F.regexp_extract_all("value", F.lit(' REF="([^"]*)"'), F.lit(1)).alias("refs"))
    repeated = objects.groupBy("document", "obj_id").agg(F.count(F.lit(1)).alias("n"), F.min("class_name").alias("class_name")).where(
        "n > 1").select("document", "class_name", "obj_id", F.lit("unique_tid").alias("rule"), F.col("obj_id").alias("value"))
    refs = objects.select("document", "class_name", "obj_id", F.explode("refs").alias("value"))
    known = objects.select("document", F.col("obj_id").alias("value"))
    dangling = refs.join(known, ["document", "value"], "left_anti").select(
        "document", "class_name", "obj_id", F.lit("reference").alias("rule"), "value")
    if elsewhere is not None:
        dangling = dangling.join(elsewhere.select(F.col("obj_id").alias("value")), "value", "left_anti")
    return repeated.unionByName(dangling)


# ---------------------------------------------------------------------------------------------
# Reading


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


class _Parts:
    """The part files of a document, read as one stream."""

    def __init__(self, fs: pafs.FileSystem, paths: list[str]):
        self._parts = (fs.open_input_stream(path) for path in paths)
        self._part = next(self._parts, None)

    def read(self, size: int) -> bytes:
        while self._part is not None:
            data = self._part.read(size)
            if data:
                return data
            self._part.close()
            self._part = next(self._parts, None)
        return b""

    def __enter__(self) -> _Parts:
        return self

    def __exit__(self, *error) -> None:
        if self._part is not None:
            self._part.close()


def _open(path: str):
    """A transfer's bytes: one file, or a folder of part files in the order of their names."""
    fs, inner = filesystem(path)
    if fs.get_file_info(inner).type != pafs.FileType.Directory:
        return fs.open_input_stream(inner)
    return _Parts(fs, sorted(f.path for f in fs.get_file_info(pafs.FileSelector(inner)) if f.base_name.startswith("part-")))


def _cut_file(path: str) -> Iterator[tuple]:
    """Stream one transfer file into object rows; a malformed file ends with a row that says so."""
    depth, topic, bid, in_data, basket = 0, None, None, False, None
    with _open(path) as stream:
        try:
            for event, elem in ET.iterparse(stream, events=("start", "end")):
                if event == "start":
                    depth += 1
                    if depth == 2 and _local(elem.tag) == "DATASECTION":
                        in_data = True
                    elif in_data and depth == 3:
                        topic, bid, basket = _local(elem.tag), elem.get("BID"), elem
                    continue
                if in_data and depth == 4:
                    for node in elem.iter():
                        node.tag = _local(node.tag)
                    elem.tail = None
                    # Carriage returns are kept as character references, so re-parsing the
                    # fragment does not fold CR LF into LF.
                    fragment = ET.tostring(elem, encoding="unicode").replace("\r", "&#xD;")
                    yield (path, bid, topic, elem.tag, elem.get("TID"), fragment)
                    basket.clear()
                elif depth == 3:
                    elem.clear()
                elif depth == 2 and _local(elem.tag) == "DATASECTION":
                    in_data = False
                depth -= 1
        except ET.ParseError as error:
            yield (path, bid, topic, MALFORMED, None, str(error))


# Lines of a part file: an object, or the start of a basket.
_OBJECT_LINE = re.compile(r'<([^\s>]+) TID="([^"]*)">.*</\1>', re.S)
_BASKET_LINE = re.compile(r'<([^\s>]+) BID="([^"]*)">')
_ENVELOPE_LINE = re.compile(r"<\?xml |<TRANSFER |<HEADERSECTION |<DATASECTION>|</[^>]*>$")
_ENTITIES = {ref: raw for raw, ref in _REFERENCES[3:]}


def _lines(path: str) -> Iterator[str]:
    fs, inner = filesystem(path)
    with fs.open_input_stream(inner) as stream, io.TextIOWrapper(stream, encoding="utf-8", newline="\n") as text:
        for line in text:
            yield line.removesuffix("\n")


def _part_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per part file the last basket that starts in it (null: none) and whether the document ends there."""
    for batch in batches:
        found = []
        for path, document in zip(batch["path"], batch["document"]):
            basket, ended = None, path == document
            for line in _lines(path) if path != document else ():
                if ' BID="' in line[:500] and _BASKET_LINE.fullmatch(line):
                    basket = line
                elif line == "</TRANSFER>":
                    ended = True
            found.append((path, document, basket, ended))
        yield pd.DataFrame(found, columns=["path", "document", "basket", "ended"])


def _cut_part(path: str, document: str, basket: str | None, cut_off: bool) -> Iterator[tuple]:
    """Object rows of a part file that starts within ``basket``; what is no line of a transfer ends them."""
    topic, bid = None, None
    if basket:
        topic, bid = _BASKET_LINE.fullmatch(basket).groups()
        bid = unescape(bid, _ENTITIES)
    for line in _lines(path):
        found = _OBJECT_LINE.fullmatch(line)
        if found:
            try:
                expat.ParserCreate().Parse(line, True)
            except expat.ExpatError as error:
                yield (document, bid, topic, MALFORMED, None, str(error))
                return
            tag, tid = found.groups()
            yield (document, bid, topic, tag, unescape(tid, _ENTITIES) if "&" in tid else tid, line)
        elif start := _BASKET_LINE.fullmatch(line):
            topic, bid = start[1], unescape(start[2], _ENTITIES)
        elif line and not _ENVELOPE_LINE.match(line):
            yield (document, bid, topic, MALFORMED, None, f"not an object on a line of its own: {line[:200]}")
            return
    if cut_off:
        yield (document, bid, topic, MALFORMED, None, "the document has no end")


def _cut_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file", "bid", "topic", "class_tag", "tid", "xml"]
    for batch in batches:
        for path, document, basket, cut_off in batch[["path", "document", "basket", "cut_off"]].itertuples(index=False):
            rows = []
            for row in _cut_file(path) if path == document else _cut_part(path, document, basket, cut_off):
                rows.append(row)
                if len(rows) >= 10000:
                    yield pd.DataFrame(rows, columns=cols)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=cols)


def _list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(path, document)`` per file: a part file's document is its folder, any other file is its own."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = reader.load(paths if isinstance(paths, str) else list(paths)).select("path")
    files = files.where(F.col("path").rlike(r"(?i)\.(xtf|xml|txt)$"))
    return files.select("path", F.regexp_replace("path", r"/part-[^/]*$", "").alias("document"))


def list_transfer_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row ``path`` per transfer under the given files or folders (content unread): a file
    ``.xtf``, ``.xml`` or ``.txt``, or the folder that holds a document's part files."""
    return _list_files(spark, paths).select(F.col("document").alias("path")).distinct()


def read_objects(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All objects of all transfer files: ``(file, bid, topic, class_tag, tid, xml)``.

    Files are the unit of parallelism, the part files of :func:`write_transfer` included. Each is
    streamed, so it never has to fit in memory. A first pass finds the basket in which each part starts.
    """
    files = _list_files(spark, paths).distinct()
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")), files.count())
    ends = files.repartition(n, "path").mapInPandas(_part_ends, "path string, document string, basket string, ended boolean")
    parts = Window.partitionBy("document").orderBy("path")
    before = F.last("basket", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1))
    cut_off = F.lead("path").over(parts).isNull() & ~F.max("ended").over(Window.partitionBy("document"))
    starts = materialize(ends.select("path", "document", before.alias("basket"), cut_off.alias("cut_off")))
    return starts.repartition(n, "path").mapInPandas(_cut_files, OBJECT_SCHEMA)


def store_objects(spark: SparkSession, paths: str | Sequence[str], target: str) -> DataFrame:
    """:func:`read_objects`, read once and written to the new folder ``target`` by class, so that each
    class is read by itself."""
    read_objects(spark, paths).write.mode("errorifexists").partitionBy("class_tag").parquet(target)
    return spark.read.schema(OBJECT_SCHEMA).parquet(target)


def part_lines(spark: SparkSession, paths: str | Sequence[str], tags: Sequence[str]) -> DataFrame:
    """``(file, class_tag, tid, xml)`` of the objects of the given classes in the part files under
    ``paths``. Each object is a line there, so Spark's text reader finds them, without their baskets."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").text(
        paths if isinstance(paths, str) else list(paths)).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("xml")))
    tag = F.substring_index(F.substring("xml", 2, 500), " ", 1)
    return lines.where(F.col("xml").startswith("<") & tag.isin(list(tags))).select(
        "file", tag.alias("class_tag"), plain_text(F.regexp_extract("xml", '^<[^ ]+ TID="([^"]*)"', 1)).alias("tid"), "xml")


def parse_objects(objects: DataFrame, class_tag: str, schema: str) -> DataFrame:
    """Typed rows of one class: ``from_xml`` with the class schema (``_TID`` is the transfer id).

    Empty elements read as null.
    """
    rows = objects.where(F.col("class_tag") == F.lit(class_tag))
    parsed = rows.select("file", "bid", "tid", F.from_xml("xml", schema).alias("_o"))
    return parsed.select("file", "bid", "tid", "_o.*")


def geometry_from_xml(xml: Column, kind: str, srid: int = 2056) -> Column:
    """Geometry struct from the inner XML of a COORD, POLYLINE or SURFACE element."""
    def num(e: Column, tag: str) -> Column:
        return F.regexp_extract(e, f"<{tag}>([^<]*)</{tag}>", 1).try_cast("double")

    def vertices(fragment: Column) -> Column:
        items = F.regexp_extract_all(fragment, F.lit("<(COORD|ARC)>.*?</(COORD|ARC)>"), F.lit(0))
        def expand(e: Column) -> Column:
            end = F.struct(num(e, "C1").alias("x"), num(e, "C2").alias("y"), num(e, "C3").alias("z"),
                           F.lit(False).alias("arc"))
            mid = F.struct(num(e, "A1").alias("x"), num(e, "A2").alias("y"), F.lit(None).cast("double").alias("z"),
                           F.lit(True).alias("arc"))
            return F.when(e.startswith("<ARC>"), F.array(mid, end)).otherwise(F.array(end))
        return F.flatten(F.transform(items, expand))

    if kind == "polygon":
        rings = F.transform(F.regexp_extract_all(xml, F.lit("<BOUNDARY>.*?</BOUNDARY>"), F.lit(0)), vertices)
        parts = F.array(rings)
    else:
        parts = F.array(F.array(vertices(xml)))
    geom = F.struct(F.lit(kind).alias("kind"), F.lit(srid).alias("srid"), parts.alias("parts"))
    return F.when(F.nullif(xml, F.lit("")).isNull(), F.lit(None)).otherwise(geom)


# ---------------------------------------------------------------------------------------------
# Model detection

# Exchange models in order of priority, and the profile each selects. The water model is
# accepted under both names that occur.
MODEL_PRIORITY = [
    ("VSA_KEK_2019_LV95", "VSA_KEK_2019_LV95"),
    ("SIA405_ABWASSER_2015_LV95", "SIA405_ABWASSER_2015_LV95"),
    ("DSS_2015_LV95", "DSS_2015_LV95"),
    ("SIA405_WASSER_LV95", "SIA405_WASSER_LV95"),
    ("SIA405_WASSER_2015_LV95", "SIA405_WASSER_LV95"),
]


def _header_models(path: str) -> list[str]:
    names: list[str] = []
    with _open(path) as stream:
        try:
            for event, elem in ET.iterparse(stream, events=("end",)):
                tag = _local(elem.tag)
                if tag == "MODEL" and elem.get("NAME") is not None:
                    names.append(elem.get("NAME"))
                elif tag == "HEADERSECTION":
                    break
        except ET.ParseError:
            pass
    return names


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"file": batch["path"], "models": [_header_models(p) for p in batch["path"]]})


def detect_model(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Per file: ``(file, models, model)``, the model chosen by priority KEK, SIA405, DSS, water,
    else "not found". Only each header is read."""
    files = list_transfer_files(spark, paths)
    headers = files.mapInPandas(_headers, HEADER_SCHEMA)
    choice = F.lit("not found")
    for name, profile in reversed(MODEL_PRIORITY):
        choice = F.when(F.array_contains("models", name), F.lit(profile)).otherwise(choice)
    return headers.withColumn("model", choice)


class _HeaderModels:
    """Parser target that keeps the names of the header's models and builds no tree."""

    def __init__(self):
        self.open: list[str] = []
        self.names: list[str] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        self.open.append(_local(tag))
        if self.open[1:] == ["HEADERSECTION", "MODELS", "MODEL"] and "NAME" in attributes:
            self.names.append(attributes["NAME"])

    def end(self, tag: str) -> None:
        self.open.pop()

    def close(self) -> list[str]:
        return self.names


def _text_models(content: str | None) -> list[str] | None:
    """Model names in the header of a transfer's text, None if it is not well-formed to its end."""
    if content is None:
        return None
    parser = ET.XMLParser(target=_HeaderModels())
    try:
        parser.feed(content)
        return parser.close()
    except ET.ParseError:
        return None


def detect_text_model(files: DataFrame) -> DataFrame:
    """Per row of ``files`` (``file_name``, ``content``): ``(file_name, model)``, the first of the
    profiles KEK, SIA405, DSS and water that the header names exactly, else "not found"; null if the
    content is null or not well-formed as a whole."""
    profiles = list(dict.fromkeys(profile for _, profile in MODEL_PRIORITY))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_text_models(content) for content in batch["content"]]
            yield pd.DataFrame({"file_name": batch["file_name"], "model": [
                None if names is None else next((p for p in profiles if p in names), "not found")
                for names in found]}, dtype=object)

    return files.select("file_name", "content").mapInPandas(judge, "file_name string, model string")
