"""Class specs: the schemas, code lists, exchange names and constraints of the registers."""

from rivulet.specs.register import GEOMETRY, TABLES, schema_of

__all__ = ["GEOMETRY", "TABLES", "schema_of"]
