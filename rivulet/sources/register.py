"""Scan register tables (one Parquet dataset per class) with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.specs.register import TABLES, schema_of


def table_path(register_dir: str, table: str) -> str:
    return f"{register_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, register_dir: str, table: str) -> DataFrame:
    """One class table of a register, typed by its spec."""
    if table not in TABLES:
        raise KeyError(f"unknown register table {table!r}")
    return spark.read.schema(schema_of(table)).parquet(table_path(register_dir, table))


class Register:
    """Lazy access to the tables of one register folder: ``reg["reach"]``."""

    def __init__(self, spark: SparkSession, register_dir: str, tables: dict[str, DataFrame] | None = None):
        """``tables`` replaces the stored version of some tables (such as a newly published one)."""
        self.spark = spark
        self.register_dir = register_dir
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, self.register_dir, table)
        return self._tables[table]

    def tables(self, names) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}
