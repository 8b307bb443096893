"""Writers for delimited text, CSV, Avro and partitioned outputs."""

__all__ = [
]
