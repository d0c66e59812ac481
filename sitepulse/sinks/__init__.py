"""Writers: tables, partitioned daily tables, adapter documents and platform messages."""

from sitepulse.sinks.tables import overwrite_partitions, write_table

__all__ = ["overwrite_partitions", "write_table"]
