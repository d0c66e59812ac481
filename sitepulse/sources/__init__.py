"""Readers for the input tables, batch and streaming, always with a declared schema."""

from sitepulse.sources.entities import read_entity_export
from sitepulse.sources.tables import (load_sensor_docs, read_table, read_table_stream,
                                      table_path)

__all__ = ["read_entity_export", "load_sensor_docs", "read_table", "read_table_stream", "table_path"]
