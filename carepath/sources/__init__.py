"""Readers for the input tables, always with declared schemas."""

from carepath.sources.schemas import SCHEMAS
from carepath.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
