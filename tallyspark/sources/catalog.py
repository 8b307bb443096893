"""Catalog tables: tables over files, and the two-family member table.

Tables over existing files are external (``LOCATION``): dropping them leaves the files.
The family table is managed, so recreating it drops its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_csv_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Expose quoted CSV files with a header as a typed, queryable catalog table."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(
        f"""CREATE TABLE {_quote(name)} ({columns}) USING csv
        OPTIONS (header '{str(header).lower()}', quote '"', escape '"',
                 multiLine '{str(multiline).lower()}', ignoreLeadingWhiteSpace 'false',
                 ignoreTrailingWhiteSpace 'false', mode 'PERMISSIVE')
        LOCATION '{path}'"""
    )
    return spark.table(name)


def register_table(
    spark: SparkSession, df: DataFrame, name: str, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and register a named catalog table over it."""
    df.write.mode(mode).parquet(path)
    return register_files(spark, name, path, df.schema)


def register_files(spark: SparkSession, name: str, path: str, schema: StructType) -> DataFrame:
    """Register the Parquet files at ``path`` as a named catalog table; a missing folder
    makes an empty table."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def recreate_family_table(
    spark: SparkSession,
    name: str,
    families: Sequence[str],
    compression: str = "none",
) -> DataFrame:
    """Drop the table if present and create it empty: a string row key plus one
    ``map<string, binary>`` column per column family (qualifier -> value bytes).

    The table is managed (stored under the catalog's warehouse folder), so dropping it also
    removes its rows and the recreated table starts empty.
    """
    cols = ", ".join(f"`{f}` map<string,binary>" for f in families)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(
        f"CREATE TABLE {_quote(name)} (row_key string, {cols}) USING parquet "
        f"OPTIONS (compression '{compression}')"
    )
    return spark.table(name)
