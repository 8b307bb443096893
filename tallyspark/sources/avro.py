"""Avro containers.

Records are written under a caller-supplied Avro schema (field names, types and sort
``order`` attributes), so the files carry exactly the declared record layout.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The Avro file format class shipped in Spark's avro module.  Its short name "avro" is only
# registered when the module is added as a package, while the class name always resolves.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_format(spark: SparkSession) -> str:
    """The Avro format name to pass to ``DataFrameReader/Writer.format``."""
    return AVRO_CLASS


def record_schema(name: str, fields: Sequence[tuple], namespace: str | None = None) -> dict:
    """An Avro record schema from ``(name, type)`` or ``(name, type, order)`` tuples."""
    out = []
    for f in fields:
        entry = {"name": f[0], "type": f[1]}
        if len(f) > 2 and f[2]:
            entry["order"] = f[2]
        out.append(entry)
    schema = {"type": "record", "name": name, "fields": out}
    if namespace:
        schema["namespace"] = namespace
    return schema


def write_avro(
    df: DataFrame, path: str, avro_schema: dict | str | None = None, mode: str = "errorifexists"
) -> None:
    """Write an Avro container; columns must already carry the schema's names and types.

    The writer keeps row order within each task, so sort first when order matters.
    """
    writer = df.write.mode(mode).format(avro_format(df.sparkSession))
    if avro_schema is not None:
        text = avro_schema if isinstance(avro_schema, str) else json.dumps(avro_schema)
        writer = writer.option("avroSchema", text)
    writer.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(avro_format(spark)).load(path)


def write_avro_pairs(df: DataFrame, path: str, key: str | Sequence[str], value: str,
                     avro_schema: dict | None = None, mode: str = "errorifexists") -> None:
    """Avro key/value container: ``key`` is one column (a plain key) or several columns
    (a record key); ``value`` is one column."""
    from pyspark.sql import functions as F

    key_col = F.col(key) if isinstance(key, str) else F.struct(*key)
    write_avro(df.select(key_col.alias("key"), F.col(value).alias("value")), path, avro_schema, mode)


def sort_by_avro_schema(df: DataFrame, avro_schema: dict) -> DataFrame:
    """Sort by the schema's fields in declared order, each ascending unless its ``order``
    attribute says ``descending``; fields with ``order: ignore`` do not take part.  Nested
    record fields sort by their own fields in turn."""
    from pyspark.sql import functions as F

    def keys(schema: dict, prefix: str):
        out = []
        for field in schema["fields"]:
            name = prefix + field["name"]
            order = field.get("order", "ascending")
            if order == "ignore":
                continue
            ftype = field["type"]
            if isinstance(ftype, dict) and ftype.get("type") == "record":
                out.extend(keys(ftype, name + "."))
            else:
                out.append(F.col(name).desc() if order == "descending" else F.col(name).asc())
        return out

    return df.orderBy(*keys(avro_schema, ""))
