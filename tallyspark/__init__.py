"""tallyspark: text, weather-record and relational analytics on Spark DataFrames.

Subpackages:

* ``sources``   – readers: text lines, delimited and CSV records, Avro, JDBC, catalog tables.
* ``sinks``     – writers: delimited text, CSV, Avro, sharded and range-routed outputs.
* ``functions`` – column expressions: tokenizers, fixed-width field parsing, strict number parsing.
* ``operators`` – reusable DataFrame -> DataFrame operators (top per group, anti-join,
  scaled means, sketches, connected components, blocked similarity).
* ``plans``     – the complete jobs built from the pieces above, each with a runner that reads
  the input tables from a folder.
* ``streaming`` – spool-directory ingestion and streaming aggregations.
* ``session``   – session settings and the shared work folder (``spark.checkpoint.dir``).
"""

__version__ = "0.1.0"
