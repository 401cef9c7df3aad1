"""Tables written as whole new versions and published last.

A version is a Parquet folder ``<table>/versions/<version>`` written through Spark's
commit protocol; only after that write commits is an empty marker
``<table>/_published/<version>`` created. Readers take the newest marker, so a run
stopped midway publishes nothing, and a path being read is never overwritten.
"""

from __future__ import annotations

import time

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.fs import filesystem as _filesystem


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame reading it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionConflict(RuntimeError):
    """Another run published a version while this one was being written."""


def new_version_name(newest: str = "") -> str:
    """A name that sorts after ``newest``: the time to the nanosecond, or one more than the
    newest where the clocks disagree."""
    now = time.time_ns()
    name = f"v{time.strftime('%Y%m%d%H%M%S', time.gmtime(now // 10**9))}{now % 10**9:09d}"
    if name > newest:
        return name
    return f"v{int(newest[1:].split('-')[0].ljust(23, '0')) + 1}"


def publish_version(df: DataFrame, table_dir: str, based_on: str | None = "") -> DataFrame:
    """Write ``df`` as a new version of the table at ``table_dir``, publish it, and read it back.
    ``based_on`` is the version that ``df`` was made from, as for :func:`replace_tables`."""
    root, _, name = table_dir.rstrip("/").rpartition("/")
    return replace_tables({name: df}, root, {} if based_on == "" else {name: based_on})[name]


def published_versions(table_dir: str) -> list[str]:
    """Published versions of a table, oldest first."""
    filesystem, base = _filesystem(table_dir.rstrip("/"))
    selector = pafs.FileSelector(f"{base}/_published", allow_not_found=True)
    return sorted(info.base_name for info in filesystem.get_file_info(selector))


def read_newest(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, str | None]:
    """The newest published version and its name, both None when nothing is published yet."""
    versions = published_versions(table_dir)
    if not versions:
        return None, None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/versions/{versions[-1]}"), versions[-1]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest published version, or None when nothing is published yet."""
    return read_newest(spark, table_dir)[0]


def replace_tables(tables: dict[str, DataFrame], target_dir: str,
                   based_on: dict[str, str | None] | None = None) -> dict[str, DataFrame]:
    """Full refresh: each target table's current version holds only this run's rows.

    All tables are written first and published afterwards, so readers never see a
    mix of this run's and an earlier run's tables for longer than the publishing loop.
    A version that another run publishes meanwhile is not overruled: it may hold rows
    that this run has not read, so this run publishes nothing and raises
    :class:`VersionConflict`. A run that merges into a table names in ``based_on`` the version that
    it read (None: there was none), so that one published since then counts as well.
    """
    root = target_dir.rstrip("/")
    before = {name: published_versions(f"{root}/{name}") for name in tables}
    based_on = based_on or {}
    stale = [name for name in based_on if (before[name] or [None])[-1] != based_on[name]]
    if stale:
        raise VersionConflict(f"{', '.join(stale)} in {root}: a newer version was published; read it and run again")
    version = new_version_name(max((v[-1] for v in before.values() if v), default=""))
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}/versions/{version}")
    changed = [name for name in tables if published_versions(f"{root}/{name}") != before[name]]
    if changed:
        raise VersionConflict(f"{', '.join(changed)} in {root}: a newer version was published; read it and run again")
    filesystem, base = _filesystem(root)
    out = {}
    for name in tables:
        filesystem.create_dir(f"{base}/{name}/_published", recursive=True)
        with filesystem.open_output_stream(f"{base}/{name}/_published/{version}") as marker:
            marker.write(b"")
        out[name] = next(iter(tables.values())).sparkSession.read.parquet(f"{root}/{name}/versions/{version}")
    return out
